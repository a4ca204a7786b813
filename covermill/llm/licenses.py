"""Template-based detection of licence mentions and notices in documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from covermill.errors import ConfigurationError, MissingInputError
from covermill.llm.frames import text_or_empty
from covermill.llm.license_templates import (
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from covermill.llm.templates import TokenAutomaton, split_words
from covermill.sources.files import Folder, escape_glob

_SCAN_SCHEMA = """
    n_words long,
    licenses array<struct<first_word: long, last_word: long, template: int, label: string,
                          fixed_words: long, fields: map<string, string>>>
"""
# A match with this many literal words scores 0.5.
_CONFIDENCE_MIDPOINT = 5
_TEMPLATE_SUFFIX = ".template.txt"


def read_templates(
    spark: SparkSession, template_dir: str, max_bytes: int = 32 << 20
) -> list[LicenseTemplate]:
    """Read the `<label>.template.txt` files in a directory, lowercasing and sorting by label.

    All templates are sent to every task, so `ConfigurationError` is raised if their total size
    exceeds `max_bytes`. It is also raised for invalid markup, listing the affected files.
    `MissingInputError` is raised if the directory has no templates.
    """
    if not Folder(spark, template_dir).last_name(f"*{_TEMPLATE_SUFFIX}"):
        raise MissingInputError(
            f"{template_dir} has no file that ends in {_TEMPLATE_SUFFIX}"
        )
    files_df = spark.read.text(
        f"{escape_glob(template_dir)}/*{_TEMPLATE_SUFFIX}", wholetext=True
    )
    if (files_df.agg(F.sum("_metadata.file_size")).first()[0] or 0) > max_bytes:
        raise ConfigurationError(
            f"The templates in {template_dir} take more than {max_bytes} bytes"
        )
    templates, errors = [], []
    for file_name, markup in files_df.select("_metadata.file_name", "value").collect():
        templates.append(
            LicenseTemplate(
                unquote(file_name).removesuffix(_TEMPLATE_SUFFIX).lower(), markup
            )
        )
        try:
            TokenAutomaton(markup)
        except ValueError as exc:
            errors.append(f"{unquote(file_name)}: {exc}")
    if errors:
        raise ConfigurationError("Unusable templates. " + "; ".join(sorted(errors)))
    return sorted(templates)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = MENTION_TEMPLATES + NOTICE_TEMPLATES,
) -> DataFrame:
    """Scan `text` for licences and return `docs` with `n_words` and `licenses` added or replaced.

    Each entry in `licenses` describes a span that matches a template: its 0-based first_word and
    last_word, the template's index and label, the number of literal words matched, and the `fields`
    captured by named replaceable regions. A template does not match if any required word is wrong
    or missing. Entries are sorted by position, then by template, and matches from different
    templates may overlap.

    Rows are scanned independently with no shuffle, so IDs may be null or duplicated. Null text is
    treated as empty, with no words or matches. Texts are never truncated, and scan time is linear
    in their length. Empty input returns no rows.
    """
    # Index templates by their longest required word, and run one only if all its required words occur.
    templates_by_word = defaultdict(list)
    for template_idx, (label, markup) in enumerate(templates):
        required_words = TokenAutomaton(markup).mandatory
        templates_by_word[max(sorted(required_words), key=len)].append(
            (template_idx, label, markup, required_words)
        )
    vocabulary = {
        word
        for group in templates_by_word.values()
        for *_, required_words in group
        for word in required_words
    }
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def find_matches(words: list[bytes]) -> Iterator[tuple]:
        present_words = vocabulary.intersection(words)
        for word in present_words & templates_by_word.keys():
            for template_idx, label, markup, required_words in templates_by_word[word]:
                if required_words <= present_words:
                    for first_word, last_word, fixed_words, fields in _compile_template(
                        markup
                    ).matches(words):
                        yield first_word, last_word, template_idx, label, fixed_words, fields

    @F.arrow_udf(schema)
    def scan_batch(texts: pa.Array) -> pa.Array:
        tokenized_texts = (split_words(text.as_py()) for text in texts)
        return pa.array(
            [(len(words), sorted(find_matches(words))) for words in tokenized_texts],
            arrow_type,
        )

    scan_result = scan_batch(text_or_empty().cast("binary"))
    return docs.withColumns({name: scan_result[name] for name in schema.names})


def summarize_licenses(
    docs: DataFrame,
    mentions: Sequence[LicenseTemplate] = MENTION_TEMPLATES,
    notices: Sequence[LicenseTemplate] = NOTICE_TEMPLATES,
) -> DataFrame:
    """Summarize the `scan_licenses` matches for each (doc_id, text) row. Other columns are ignored.

    n_base counts the matches of `mentions`, first_word and last_word are their minimum and maximum
    start positions (null if there are none), and base_labels lists their labels. `labels` also
    includes matches of `notices`. Label lists are sorted and comma-separated. The score is 0 with
    no match and approaches 1 as the best match's literal word count grows: 0.29 for a two-word name
    and above 0.9 for the licence text itself.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    all_matches = F.col("licenses")
    mention_matches = F.filter(
        all_matches, lambda entry: entry["template"] < len(mentions)
    )
    max_fixed_words = F.coalesce(F.array_max(all_matches["fixed_words"]), F.lit(0))
    return scan_licenses(docs.select("doc_id", "text"), [*mentions, *notices]).select(
        "doc_id",
        "n_words",
        F.size(mention_matches).cast("long").alias("n_base"),
        F.array_min(mention_matches["first_word"]).alias("first_word"),
        F.array_max(mention_matches["first_word"]).alias("last_word"),
        format_labels(mention_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        (max_fixed_words / (max_fixed_words + _CONFIDENCE_MIDPOINT)).alias("score"),
    )


@lru_cache(maxsize=256)
def _compile_template(markup: str) -> TokenAutomaton:
    """Compile and cache a template. Tasks receive markup and compile only candidate templates."""
    return TokenAutomaton(markup)
