"""Default templates for the license scan: notices, SPDX tags and full license texts.

Related licenses share most of their wording; double braces mark the distinguishing phrase.
"""

from importlib.resources import files

SPDX_IDENTIFIERS = """
    0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause
    BSL-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0
    CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3 GPL-2.0 GPL-3.0
    ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MPL-1.1 MPL-2.0 MS-PL OFL-1.1 PSF-2.0 Unlicense WTFPL Zlib
""".split()


def _gnu_header(title: str, version: str) -> tuple[str, str]:
    """Return a GNU license's grant clause, which is often quoted alone, and its standard header."""
    phrase = f"{title} as published by the Free Software Foundation, either version {version}"
    grant = _mark_phrase(phrase) + " of the License"
    return grant, (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {grant}, or (at your option) any later version. This program is distributed in "
        "the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for "
        "more details."
    )


def _mark_phrase(phrase: str) -> str:
    return "{{" + phrase + "}}"


def _load_license_text(name: str, key_phrase: str | None) -> str:
    path = files(__package__) / "license_texts" / f"{name}.txt"
    text = " ".join(path.read_text(encoding="utf-8").split())
    return text.replace(key_phrase, _mark_phrase(key_phrase), 1) if key_phrase else text


def _merge_templates(
    *mappings: dict[str, tuple[str, ...]]
) -> dict[str, tuple[str, ...]]:
    names = sorted(set().union(*mappings))
    return {
        name: tuple(text for mapping in mappings for text in mapping.get(name, ()))
        for name in names
    }


# One-line notices, standard headers and license text excerpts, keyed by SPDX identifier.
_NOTICE_EXCERPTS = {
    "AGPL-3.0": _gnu_header("GNU Affero General Public License", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.{{apache.org/licenses/LICENSE-2.0}}",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    "BSL-1.0": ("Distributed under the {{Boost Software License}}, Version 1.0.",),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the "
        "{{Eclipse Public License 2.0}}",
    ),
    "GFDL-1.3": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the {{GNU Free Documentation License, Version 1.3}}",
    ),
    "GPL-2.0": (
        "{{GNU General Public License, version 2}}.",
        *_gnu_header("GNU General Public License", "2"),
    ),
    "GPL-3.0": (
        "{{GNU General Public License, version 3}}.",
        *_gnu_header("GNU General Public License", "3"),
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is {{hereby granted, provided that}} the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-2.0": _gnu_header("GNU Library General Public License", "2"),
    "LGPL-2.1": _gnu_header("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_header("GNU Lesser General Public License", "3"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
_SPDX_TAGS = {
    name: (_mark_phrase(f"SPDX-License-Identifier: {name}"),)
    for name in SPDX_IDENTIFIERS
}
# Maps each license in ``license_texts`` to the phrase distinguishing it from similar ones, if any.
_FULL_TEXT_KEY_PHRASES = {
    "Apache-2.0": None,
    "BSD-2-Clause": "with the distribution. THIS SOFTWARE",
    "BSD-3-Clause": "endorse or promote",
    "CC0-1.0": None,
    "GFDL-1.3": "Version 1.3, 3 November 2008",
    "GPL-2.0": "This License applies to any program or other work",
    "GPL-3.0": "refers to version 3 of the GNU General Public License",
    "ISC": "hereby granted, provided that",
    "LGPL-2.1": "Version 2.1, February 1999",
    "LGPL-3.0": None,
    "MIT": "shall be included in all copies",
    "MPL-1.1": None,
    "MPL-2.0": None,
    "Unlicense": None,
    "Zlib": None,
}

LICENSE_NOTICES = _merge_templates(_NOTICE_EXCERPTS, _SPDX_TAGS)
LICENSE_TEXTS = {
    name: (_load_license_text(name, phrase),)
    for name, phrase in _FULL_TEXT_KEY_PHRASES.items()
}
LICENSE_TEMPLATES = _merge_templates(LICENSE_NOTICES, LICENSE_TEXTS)
