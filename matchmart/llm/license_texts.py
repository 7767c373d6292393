"""Built-in catalogue of licence texts and notices, keyed by SPDX id."""

from collections.abc import Iterator
from itertools import product

# The wording of the short permissive licences, without titles and copyright lines.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
MIT_CONDITION = """subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""
MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted"""
ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in all
copies."""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

FULL_TEXTS = {
    "MIT": (MIT_GRANT, MIT_CONDITION, MIT_DISCLAIMER),
    "MIT-0": (MIT_GRANT, MIT_DISCLAIMER),
    "BSD-2-Clause": (BSD_CONDITIONS, BSD_DISCLAIMER),
    "BSD-3-Clause": (BSD_CONDITIONS, BSD_NO_ENDORSEMENT, BSD_DISCLAIMER),
    "ISC": (ISC_GRANT, ISC_CONDITION, ISC_DISCLAIMER),
    "0BSD": (ISC_GRANT, ISC_DISCLAIMER),
}

# Long licences are identified by the SHA-256 digest of their normalised published text.
PUBLISHED_DIGESTS = {
    "Apache-2.0": "cf370e403ae260fcda3091cf9a2bc2059ef6e92609ede33faf97fb3aee050171",
    "Artistic-1.0-Perl": "85561ae303e284af4ca8d18601d24503e92faff9f2ed95b139cd53cca420e631",
    "CC0-1.0": "d0fdf97f5242f884441dee6da494dbc9221492195180913b2363e6ce33eacc93",
    "GFDL-1.2-only": "af8ce0b5ba56876cb5c9342967444b1f4ddf75d25c405a8a86888083faedb018",
    "GFDL-1.3-only": "892bbcb93419eb12aaff93809e77b8a6794dbbaa91f6d181bac96603edbd4814",
    "GPL-1.0-only": "cb4e1bab58d3da3b853166608cb70f2391a2031ee7e691901dbf504e3fdf63d7",
    "GPL-2.0-only": "0c82d360b267708b3726eab79e5961d92ecaf9c4685b39b384a6838dc6cadc59",
    "GPL-3.0-only": "eb3f928e31615ee575c40355ff1e0d8aef7afca0f8dd6ec6236a6b5adb4dfeb9",
    "LGPL-2.0-only": "b543954455d7239c0989ae25e7f8c6b08823077aa057f27a23849a885e5cf5d2",
    "LGPL-2.1-only": "c397fda2c74635840682b95ae770e8e1d9d5a1097c8389a185ca31bec5311ae5",
    "LGPL-3.0-only": "7d0ea7b8acb5186afdfe18a9aeaf26296bff0caa4da123687d0b276867ce668b",
    "MPL-1.1": "ea9edf12dc69313d43b16ab9ee2c55cbca6f71c2120aef0c4d52162e9904e552",
    "MPL-2.0": "198860738072ddda0906ae901aaac97d2fe1619215cfed694f090f052252b234",
}
# Digests of copies that end at END_OF_TERMS, omitting the appendix on how to apply the licence.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
TERMS_ONLY_DIGESTS = {
    "Apache-2.0": "4dab1e202ded4815c25cd6e2cf7663cd37b28bc1c820cf57751e0599ae6b2899",
    "GPL-1.0-only": "208f8dad694325f6a4167fde0473be21fbe71ecb9d5b042388154138fa404a70",
    "GPL-2.0-only": "6394906d48b228acaacccda8fb0431e0a5737b1b0d1f890fa4463239f29c9eb4",
    "GPL-3.0-only": "e967bb7b494cd674f8bbdac16160d3f3c912703bc7c0b48ff055cec9e7faa383",
    "LGPL-2.0-only": "dd301fc866b99ecc51776cbc7c27e83bf10421b061ae1aeac2ebb18549248cc2",
    "LGPL-2.1-only": "c3cd5a44c717763f0f40ea6b3ad2a14b7e86406bd1e3779f9fc920ca73e78340",
}

# The first paragraph of the standard file headers for the long licences.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

HEADERS = (
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", f"{APACHE_HEADER} http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", MOZILLA_HEADER),
    ("GPL-2.0-or-later", GNU_HEADER.format(kind="General", version=2)),
    ("GPL-3.0-or-later", GNU_HEADER.format(kind="General", version=3)),
    ("LGPL-3.0-or-later", GNU_HEADER.format(kind="Lesser General", version=3)),
    ("AGPL-3.0-or-later", GNU_HEADER.format(kind="Affero General", version=3)),
)

# Alternative names for each licence, followed by the phrases that precede a name in a notice.
LICENSE_ALIASES = {
    "MIT": (),
    "MIT-0": ("MIT No Attribution",),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "ISC": (),
    "0BSD": ("BSD Zero Clause",),
    "Unlicense": (),
    "Apache-2.0": ("Apache License 2.0",),
    "MPL-2.0": ("Mozilla Public License 2.0",),
    "GPL-2.0-only": ("GNU General Public License 2", "GNU GPL 2", "GPLv2", "GPL-2.0"),
    "GPL-3.0-only": ("GNU General Public License 3", "GNU GPL 3", "GPLv3", "GPL-3.0"),
    "GPL-2.0-or-later": ("GNU General Public License 2 or later",),
    "GPL-3.0-or-later": ("GNU General Public License 3 or later",),
    "LGPL-3.0-only": ("GNU Lesser General Public License 3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License 3", "AGPLv3"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-NC-SA-4.0": (),
    "CC-BY-NC-ND-4.0": (),
}
SUBJECTS = ("", "This work is", "This project is", "This software is", "Text is")
VERBS = ("licensed", "released", "distributed", "available")
ARTICLES = ("", "the")

RESERVED_ID = "LicenseRef-All-Rights-Reserved"
RESERVED_NOTICE = "All rights reserved."


def _name_variants(license_id: str) -> list[str]:
    return [
        name + suffix
        for name in (license_id, *LICENSE_ALIASES[license_id])
        for suffix in ("", " License")
    ]


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield (licence id, text) for each full text (with and without a title), header and notice."""
    for license_id, parts in FULL_TEXTS.items():
        titles = product(
            ("", "The"), _name_variants(license_id), ("", f"({license_id})")
        )
        for title in ("", *map(" ".join, titles)):
            yield license_id, "\n".join((title, *parts))
    yield from HEADERS
    for license_id in LICENSE_ALIASES:
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for subject, verb, article, name in product(
            SUBJECTS, VERBS, ARTICLES, _name_variants(license_id)
        ):
            yield license_id, f"{subject} {verb} under {article} {name}"
    yield RESERVED_ID, RESERVED_NOTICE
