"""License detection templates, written in the pattern syntax of :mod:`duebook.llm.automata`."""

# Phrases to flag wherever they occur, even outside a full license notice.
BASE_PHRASES = {
    "cc-by": "CC BY",
    "gpl": "General Public License",
    "reserved": "All rights reserved",
}

_LICENSED_UNDER = """(licensed|released|distributed|available|published|modify it)
    under [the terms of] [the|a|an]"""
_SPDX_TAG = "SPDX-License-Identifier:"
_LICENSE = "(License|Licence)"
_FSF_CLAUSE = "[as published by the Free Software Foundation] [either]"
_CC_VERSION = "(1.0|2.0|2.5|3.0|4.0)"

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: [<number:1>] Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    [<number:1>] Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""


def _build_gnu_template(variant: str, acronym: str, version: str) -> str:
    name = f"(GNU {variant} General Public {_LICENSE} [{acronym}] | [GNU] {acronym})"
    versioned_name = f"{name} {_FSF_CLAUSE} ([version] {version}|v{version})"
    return f"""{_LICENSED_UNDER} ({versioned_name} | [GNU] {acronym}v{version}) [0] | {_SPDX_TAG} {acronym}-{version} [0]
        | GNU {variant} General Public License Version {version}, <date:3> Copyright"""


def _build_creative_commons_template(acronym: str, full_name: str) -> str:
    return f"(CC BY {acronym} | Creative Commons Attribution {full_name}) {_CC_VERSION}"


# Standard notices for common licenses, plus the opening clauses of those usually included in full.
LICENSE_TEMPLATES = {
    **BASE_PHRASES,
    "mit": f"""{_LICENSED_UNDER} MIT {_LICENSE} | {_SPDX_TAG} MIT
        | Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12+>
        to deal in the <name:2+> without restriction, including [without limitation] the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the""",
    "apache-2.0": f"""{_LICENSED_UNDER} Apache ([Software] {_LICENSE} ([Version] 2.0|v2 [0])
        | 2.0 [{_LICENSE}]) | {_SPDX_TAG} Apache-2.0 | Apache License Version 2.0, January 2004""",
    "bsd-2-clause": f"""({_LICENSED_UNDER}|{_SPDX_TAG}) BSD 2-Clause
        | {_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED""",
    "bsd-3-clause": f"""({_LICENSED_UNDER}|{_SPDX_TAG}) BSD 3-Clause
        | {_BSD_CONDITIONS} [<number:1>] Neither the name of <holder:12+> nor the names of [its]
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission""",
    "isc": f"""{_LICENSED_UNDER} ISC {_LICENSE} | {_SPDX_TAG} ISC
        | Permission to use, copy, modify, and [or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    "mpl-2.0": f"""({_LICENSED_UNDER}|subject to the terms of the) Mozilla Public {_LICENSE} [v|version] 2.0
        | {_SPDX_TAG} MPL-2.0 | Mozilla Public License Version 2.0 1. Definitions""",
    "gpl-2.0": _build_gnu_template("", "GPL", "2"),
    "gpl-3.0": _build_gnu_template("", "GPL", "3"),
    "lgpl-2.1": _build_gnu_template("Lesser", "LGPL", "2.1"),
    "lgpl-3.0": _build_gnu_template("Lesser", "LGPL", "3"),
    "agpl-3.0": _build_gnu_template("Affero", "AGPL", "3"),
    "cc-by-only": _build_creative_commons_template("", ""),
    "cc-by-sa": _build_creative_commons_template("SA", "(ShareAlike|Share Alike)"),
    "cc-by-nd": _build_creative_commons_template("ND", "(NoDerivatives|NoDerivs)"),
    "cc-by-nc": _build_creative_commons_template("NC", "NonCommercial"),
    "cc-by-nc-sa": _build_creative_commons_template(
        "NC-SA", "NonCommercial (ShareAlike|Share Alike)"
    ),
    "cc-by-nc-nd": _build_creative_commons_template(
        "NC-ND", "NonCommercial (NoDerivatives|NoDerivs)"
    ),
    "cc0": f"CC0 1.0 [Universal] | {_LICENSED_UNDER} (CC0|Creative Commons Zero)",
    "unlicense": "This is free and unencumbered <work:3+> released into the public domain",
    "copyright-notice": "(Copyright|©) <years and holder:12+> All rights reserved",
}
