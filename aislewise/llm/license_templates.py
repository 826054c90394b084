"""Standard text templates for licence detection: notices, file headers, titles and grants."""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. The Software is provided "as is", without warranty
of any kind, express or implied, including but not limited to the warranties of merchantability,
fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort
or otherwise, arising from, out of or in connection with the Software or the use or other dealings
in the Software."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# GNU licences: identifier -> (name, version, publication date).
_GNU = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}

# Creative Commons licences: code -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> dict[str, list[str]]:
    """Return the template texts for each licence, keyed by its short identifier."""
    templates = {
        "MIT": [
            *_build_notices("the MIT License"),
            _MIT_GRANT,
            f"{_MIT_GRANT} {_MIT_CONDITIONS}",
        ],
        "Apache-2.0": [
            *_build_notices("the Apache License, Version 2.0"),
            "Apache License Version 2.0, January 2004",
            _APACHE_HEADER,
        ],
        "BSD-2-Clause": [
            *_build_notices("the BSD 2-Clause License"),
            f"{_BSD_GRANT} {_BSD_DISCLAIMER}",
        ],
        "BSD-3-Clause": [
            *_build_notices("the BSD 3-Clause License"),
            f"{_BSD_GRANT} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        ],
        "ISC": [*_build_notices("the ISC License"), _ISC_GRANT],
        "MPL-1.1": ["Mozilla Public License Version 1.1"],
        "MPL-2.0": ["Mozilla Public License Version 2.0", _MPL_HEADER],
        "Unlicense": [
            "This is free and unencumbered software released into the public domain."
        ],
        "CC0-1.0": [*_build_notices("CC0 1.0"), "CC0 1.0 Universal"],
    }
    for key, (name, version, date) in _GNU.items():
        templates[key] = [
            *_build_notices(f"the {name}, version {version}"),
            f"{name} Version {version}, {date}",
            _GNU_HEADER.format(name=name, version=version),
        ]
    for code, name in _CREATIVE_COMMONS.items():
        templates[f"CC-{code}-4.0"] = [
            *_build_notices(f"CC {code} 4.0"),
            *_build_notices(f"a Creative Commons {name} 4.0 International License"),
        ]
    for key, texts in templates.items():
        texts.insert(0, f"SPDX-License-Identifier: {key}")
    return {**templates, ALL_RIGHTS_RESERVED: ["All rights reserved."]}


def _build_notices(name: str) -> list[str]:
    return [
        f"{verb} under {name}"
        for verb in ("Licensed", "This work is licensed", "Released")
    ]
