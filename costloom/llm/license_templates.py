"""Default templates for licence detection, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. ``family`` is permissive, copyleft, non_commercial or reserved."""

    license: str
    family: str
    text: str


# SPDX identifier, family, and the licence names used in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", ("the MIT License",)),
    ("ISC", "permissive", ("the ISC License",)),
    ("BSD-2-Clause", "permissive", ("the BSD 2-Clause License",)),
    ("BSD-3-Clause", "permissive", ("the BSD 3-Clause License",)),
    (
        "Apache-2.0",
        "permissive",
        ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    ),
    ("CC0-1.0", "permissive", ("CC0 1.0", "CC0 1.0 Universal")),
    (
        "CC-BY-4.0",
        "permissive",
        ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    ),
    ("MPL-2.0", "copyleft", ("the Mozilla Public License, version 2.0",)),
    ("LGPL-2.1", "copyleft", ("the GNU Lesser General Public License, version 2.1",)),
    ("LGPL-3.0", "copyleft", ("the GNU Lesser General Public License, version 3",)),
    ("GPL-2.0", "copyleft", ("the GNU General Public License, version 2",)),
    ("GPL-3.0", "copyleft", ("the GNU General Public License, version 3",)),
    ("AGPL-3.0", "copyleft", ("the GNU Affero General Public License, version 3",)),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        (
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ),
    ),
    (
        "CC-BY-NC-4.0",
        "non_commercial",
        (
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ),
    ),
    ("CC-BY-NC-SA-4.0", "non_commercial", ("CC BY-NC-SA 4.0",)),
    ("CC-BY-NC-ND-4.0", "non_commercial", ("CC BY-NC-ND 4.0",)),
)

# Opening phrases of one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Grant clauses and standard file headers from the published licence texts.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""

_BSD_CONDITIONS = """1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, family, f"{prefix} {name}.")
        for spdx_id, family, names in _LICENSE_NAMES
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(spdx_id, family, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, family, _ in _LICENSE_NAMES
    ),
    LicenseTemplate("MIT", "permissive", _MIT_GRANT),
    LicenseTemplate("MIT", "permissive", f"{_MIT_GRANT} {_MIT_TERMS}"),
    LicenseTemplate("ISC", "permissive", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_GRANT),
    LicenseTemplate("BSD-2-Clause", "permissive", f"{_BSD_GRANT} {_BSD_CONDITIONS}"),
    LicenseTemplate("BSD-3-Clause", "permissive", _BSD_THIRD_CLAUSE),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_GRANT} {_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE}",
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_HEADER),
    LicenseTemplate(
        "Unlicense",
        "permissive",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MPL_HEADER),
    LicenseTemplate("LGPL-2.1", "copyleft", _GNU_HEADER.format("Lesser General", 2.1)),
    LicenseTemplate("LGPL-3.0", "copyleft", _GNU_HEADER.format("Lesser General", 3)),
    LicenseTemplate("GPL-2.0", "copyleft", _GNU_HEADER.format("General", 2)),
    LicenseTemplate("GPL-3.0", "copyleft", _GNU_HEADER.format("General", 3)),
    LicenseTemplate("AGPL-3.0", "copyleft", _GNU_HEADER.format("Affero General", 3)),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
)
