"""Tests for template automata and license scans. All texts and copyright holders are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covermill.errors import ConfigurationError, MissingInputError
from covermill.llm.license_templates import LicenseTemplate, optional, replaceable
from covermill.llm.licenses import summarize_licenses, read_templates, scan_licenses
from covermill.llm.queries import document_licenses
from covermill.llm.tables import read_corpus
from covermill.llm.templates import TokenAutomaton, split_words
from tests.llm.support import documents, has_clashing_columns, with_conflicting_columns
from tests.support import assert_same, collect_as_dict, data_folder, get_final_plan

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
ENDORSEMENT = """
    3. Neither the name of Imaginary Widgets Ltd. nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

# Random templates over a three-word vocabulary, as (markup, equivalent regex over letters) pairs.
TEMPLATE_REGIONS = st.recursive(
    st.sampled_from(
        [
            *((f" {word} ", word) for word in "abc"),
            (replaceable("a|b c|"), "(?:a|bc|)"),
            (replaceable(".{1,3}"), ".{1,2}"),
            (replaceable(".{0,1}"), ".?"),
            (replaceable(".+"), ".+"),
            (replaceable(".*"), ".*"),
            (replaceable(".{0,7}", "gap"), ".{0,4}"),
            (replaceable("(a )?[bc].{1,5}a|c.+", "mixed"), "(?:a?[bc].{1,3}a|c.+)"),
        ]
    ),
    lambda inner: st.lists(inner, min_size=1, max_size=3).map(
        lambda parts: (
            optional(concat_regions(parts)[0]),
            f"(?:{concat_regions(parts)[1]})?",
        )
    ),
    max_leaves=4,
)


def concat_regions(parts):
    return "".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def reference_mentions(doc_id, text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_range = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_range, labels


@settings(max_examples=500, deadline=None)
@given(
    st.lists(TEMPLATE_REGIONS, max_size=2),
    st.lists(TEMPLATE_REGIONS, max_size=2),
    st.text("abc", max_size=9),
)
def test_automaton_matches_equivalent_regex(before, after, letters):
    markup, pattern = concat_regions([*before, (" a ", "a"), *after])
    longest_matches = {}
    for end in range(len(letters)):
        starts = [
            start
            for start in range(end + 1)
            if re.fullmatch(pattern, letters[start : end + 1])
        ]
        longest_matches |= dict.fromkeys(starts[:1], end)
    matches = TokenAutomaton(markup).matches(split_words(" ".join(letters).encode()))
    assert [match[:2] for match in matches] == sorted(longest_matches.items())


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        optional("a"),
        "a " + replaceable("[0-9]+"),
        "",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


@pytest.mark.parametrize(
    "pattern", ["(a", "a)", "?", "a+", r"\d", "[^a]", "(?=a)", "(a|b) " * 13]
)
def test_rejects_patterns_not_expressible_as_tokens(pattern):
    with pytest.raises(ValueError):
        TokenAutomaton("x " + replaceable(pattern))


@pytest.mark.parametrize(
    ("wording", "is_accepted"),
    [
        ("Neither the name of Nobody Ltd. nor its licensors may", True),
        ("neither the NAMES of A, B and C nor licencors may", True),
        ("The name of Nobody may not", True),
        ("The name of may not", False),
        ("Neither the named of Nobody nor its licensors may", False),
    ],
)
def test_region_can_mix_alternation_and_wildcards(wording, is_accepted):
    pattern = r"(The name of.+?may not)|Neither the names? of.+nor\s+(?:its )?licen[cs]ors may"
    automaton = TokenAutomaton(f"3. {replaceable(pattern, 'who')} be used")
    matches = automaton.matches(split_words(f"3. {wording} be used".encode()))
    expected_capture = b" ".join(split_words(wording.encode())).decode()
    assert [match.fields for match in matches] == [
        {"who": expected_capture}
    ] * is_accepted


def test_long_wildcard_uses_one_state_and_enforces_max_length():
    automaton = TokenAutomaton(f"{replaceable('.{0,5000}', 'notice')} is granted")
    assert len(automaton._after) == 4
    (match,) = automaton.matches([b"x"] * 50_000 + [b"is", b"granted"])
    assert match == (47_500, 50_001, 2, {"notice": " ".join("x" * 2500)})


def test_reads_templates_from_folder(spark, tmp_path):
    folder = tmp_path / "our [terms]"
    folder.mkdir()
    with pytest.raises(MissingInputError):
        read_templates(spark, str(folder))
    (folder / "House 1.0+.template.txt").write_text(
        f"Lent by\n{replaceable('.+', 'who')} only"
    )
    (folder / "notes.txt").write_text("<<endOptional>>")
    templates = read_templates(spark, str(folder))
    (entry,) = (
        scan_licenses(documents(spark, [(1, "lent by me only")]), templates)
        .first()
        .licenses
    )
    assert (entry.label, entry.fields) == ("house 1.0+", {"who": "me"})
    with pytest.raises(ConfigurationError, match="more than 10 bytes"):
        read_templates(spark, str(folder), max_bytes=10)
    (folder / "torn.template.txt").write_text("a <<beginOptional>>")
    with pytest.raises(ConfigurationError, match=r"torn\.template\.txt: .* open"):
        read_templates(spark, str(folder))


def test_required_text_determines_license_label(spark):
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "gnu GENERAL\npublic licence (v. 2.0) or later": "gpl-2.0",
        "GNU General Public License, version 4": "gpl",
        "GNU Lesser General Public License as published by the Free Software Foundation; either "
        "version 2.1 of the License": "lgpl-2.1",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported": "cc-by-nc-nd-3.0",
        "Apache License, Version 2.0. Released under the MIT License.": "apache,apache-2.0,mit",
        "The Apache helicopter needs no License 2.0, admit license holders": "",
        BSD.format("*", "*") + "THIS SOFTWARE IS PROVIDED as is": "bsd-2-clause",
        BSD.format("1.", "2.") + ENDORSEMENT: "bsd-3-clause",
        BSD.format("1.", "2.").replace("must retain", "may retain") + ENDORSEMENT: "",
        BSD.format("1.", "2.") + ENDORSEMENT.replace("without", ""): "",
    }
    summary_df = summarize_licenses(documents(spark, enumerate(expected)))
    assert collect_as_dict(summary_df, "doc_id", "labels") == dict(
        enumerate(expected.values())
    )
    scores = collect_as_dict(summary_df, "doc_id", "score")
    assert 0 == scores[7] < scores[2] < scores[0] < 0.9 < scores[9] < 1


def test_custom_template_captures_replaceable_regions(spark):
    template = LicenseTemplate(
        "house",
        'Lent by <<var;name="owner";original="us";match=".+">> for <<beginOptional>>strictly'
        '<<endOptional>> <<var;name="use";match="private|research">> use',
    )
    docs = documents(spark, [(1, "Note: lent by Nobody & Zoé, for research use.")])
    (entry,) = scan_licenses(docs, [template]).first()["licenses"]
    assert entry == (1, 7, 0, "house", 5, {"owner": "nobody zoé", "use": "research"})


def test_edge_case_rows_match_reference_search(spark):
    rng = random.Random(3)
    parts = [
        *" ".join(PHRASES).split(),
        "CC",
        "MIT",
        "É",
        "K",
        "é",
        "7",
        " ",
        "_",
        "\0",
        "",
    ]
    texts = [rng.choice(" -\n_`").join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        " .. ",
        "cc by",
        "CC BY cc by",
        "mit license " * 50_000 + "cc by",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "cc by")]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words", "licenses", "labels"
    )
    summary_df = summarize_licenses(docs)
    assert_same(
        summary_df.select(*BASE_COLUMNS), [reference_mentions(*row) for row in rows]
    )
    assert has_clashing_columns(scan_licenses(docs).where("doc_id IS NULL").first())
    assert summarize_licenses(docs.limit(0)).isEmpty()


def test_sample_corpus_is_scanned_once_without_shuffle(spark):
    docs = read_corpus(spark, data_folder("sf0.01"), "documents").select(
        "doc_id", "text"
    )
    summary_df = document_licenses(spark, data_folder("sf0.01"))
    assert_same(
        summary_df.select(*BASE_COLUMNS),
        [reference_mentions(*doc) for doc in docs.collect()],
    )
    assert not summary_df.where("contains(labels, 'apache-2.0')").isEmpty()
    plan = get_final_plan(summary_df)
    assert (plan.count("Exchange"), plan.count("scan(")) == (0, 1)
