"""Templates for common licence mentions and notices, written in the `templates` module's markup."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Template markup and the label assigned to matching text. Templates may share a label."""

    label: str
    markup: str


def optional(markup: str) -> str:
    """Wrap `markup` in an optional region."""
    return f"<<beginOptional>>{markup}<<endOptional>>"


def replaceable(pattern: str, name: str = "") -> str:
    """Build a variable region that matches `pattern`. Its words are captured if `name` is set."""
    return f'<<var;name="{name}";match="{pattern}">>'


# Licence family names only. A mention does not imply a specific version or a grant.
MENTION_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

_LICENSE = replaceable("License|Licence")
_VERSION = replaceable("version|v")
_GRANT_CLAUSE = f"""{replaceable("licensed|released|distributed|available|published")} under
    {optional("the terms of")} {optional(replaceable("the|a"))}"""

# Maps each GNU licence label to its qualifier before "General Public License" and version pattern.
_GNU_VARIANTS = {
    "gpl-2.0": ("", "2|2.0"),
    "gpl-3.0": ("", "3|3.0"),
    "lgpl-2.1": ("Lesser", "2.1"),
    "lgpl-3.0": ("Lesser", "3|3.0"),
    "agpl-3.0": ("Affero", "3|3.0"),
}

# Abbreviations and full names of the Creative Commons conditions that can follow "BY".
_NO_DERIVATIVES = replaceable("NoDerivatives|NoDerivs")
_CREATIVE_COMMONS_VARIANTS = {
    "": "",
    "-sa": "ShareAlike",
    "-nd": _NO_DERIVATIVES,
    "-nc": "NonCommercial",
    "-nc-sa": "NonCommercial-ShareAlike",
    "-nc-nd": f"NonCommercial-{_NO_DERIVATIVES}",
}

_PUBLISHED_BY_CLAUSE = optional(
    f"as published by the Free Software Foundation, {optional('either')}"
)
_LIST_MARKER = replaceable(".{0,3}")
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_LIST_MARKER} Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer. {_LIST_MARKER}
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

# Notices that identify a specific licence, or that reserve or waive all rights.
NOTICE_TEMPLATES = (
    *(
        LicenseTemplate(
            label,
            f"""{optional(_GRANT_CLAUSE)} GNU {qualifier} General Public {_LICENSE} {_PUBLISHED_BY_CLAUSE} {_VERSION}
            {replaceable(version_pattern, "version")} {optional("of the License")}
            {replaceable("or later|or any later version|or at your option any later version|",
                         "later")}""",
        )
        for label, (qualifier, version_pattern) in _GNU_VARIANTS.items()
    ),
    *(
        LicenseTemplate(
            f"cc-by{suffix}-{version}",
            f"{optional(_GRANT_CLAUSE)} {name} {version} {scope}",
        )
        for suffix, conditions in _CREATIVE_COMMONS_VARIANTS.items()
        for version, scope in (
            ("3.0", optional("Unported")),
            ("4.0", optional("International")),
        )
        for name in (f"CC BY{suffix}", f"Creative Commons Attribution {conditions}")
    ),
    LicenseTemplate(
        "cc0-1.0", f"{optional(_GRANT_CLAUSE)} CC0 1.0 {optional('Universal')}"
    ),
    LicenseTemplate(
        "apache-2.0",
        f"""{optional(_GRANT_CLAUSE)} Apache {_LICENSE}, {optional(_VERSION)} 2.0
        {optional("(the License); you may not use this file except in compliance with the License")}
        """,
    ),
    LicenseTemplate(
        "mpl-2.0",
        f"{optional(_GRANT_CLAUSE)} Mozilla Public {_LICENSE} {optional(_VERSION)} 2.0",
    ),
    LicenseTemplate("mit", f"{_GRANT_CLAUSE} MIT {_LICENSE}"),
    LicenseTemplate(
        "mit",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the {replaceable("Software|Materials")}), to
        deal in the {replaceable("Software|Materials")} without restriction,
        {optional("including without limitation the rights to use, copy, modify, merge, publish")}
        """,
    ),
    LicenseTemplate(
        "isc",
        f"""Permission to use, copy, modify, and{optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ),
    LicenseTemplate("bsd-2-clause", f"{_BSD_CONDITIONS} This software is provided"),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} {_LIST_MARKER} Neither the name of {replaceable(".{1,60}", "holder")} nor
        the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "all-rights-reserved",
        f"{optional('Copyright ' + replaceable('.{1,24}', 'holder'))} All rights reserved.",
    ),
)
