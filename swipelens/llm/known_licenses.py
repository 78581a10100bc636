"""Licence texts and notices recognised by default, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

# Canonical digests of the official texts of licences that are too long to inline.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "3b3ab9ca83a9926732c98d4f0f630d65",
    "CC0-1.0": "3f9ef3dc2b126f1deab15deef5653df0",
    "GFDL-1.2": "c500806dd1bee9c4cafb2665f787ed7b",
    "GFDL-1.3": "5028ae0bdf91be99527cfeaf66381d6f",
    "GPL-1.0": "55f8518d54dd6aaea26970ec118b4554",
    "GPL-2.0": "d26cf7e78dd796beb1dc9da67cb72355",
    "GPL-3.0": "06cfcbe9a737f3ab841a4ff48fd46451",
    "LGPL-2.0": "ec85e1443dc103c533cfc946c2adde8d",
    "LGPL-2.1": "2a795a26843c3a6eb45626ff423c1797",
    "LGPL-3.0": "1eaa78569480631d2383387e4b50d67f",
    "MPL-1.1": "2c5091662e86f482dd78428d31384e82",
    "MPL-2.0": "f2dfbf64ac1bdcf253102dbcf1447382",
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_GNU_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
_GNU_WARRANTY = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<http://www.gnu.org/licenses/>.
"""

# The GNU licences: short name, full name and versions.
_GNU_FAMILY = [
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
]

# Creative Commons licence terms and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# The parts of a one-line statement such as "This work is released under the MIT License".
_SUBJECTS = ["", "This work is", "This project is", "This software is", "This file is"]
_VERBS = ["licensed under", "released under", "distributed under"]
_ARTICLES = ["", "a", "the", "the terms of the"]


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for each variant of a licence's body, notice or short statement."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    yield "Apache-2.0", _APACHE_NOTICE
    yield "MPL-2.0", _MOZILLA_NOTICE
    for short_name, name, versions in _GNU_FAMILY:
        for version, notice in product(
            versions, (_GNU_GRANT, _GNU_GRANT + _GNU_WARRANTY)
        ):
            yield f"{short_name}-{version}-or-later", notice.format(
                name=name, version=version
            )

    names = _license_names()
    bodies = {
        "MIT": _MIT,
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(third_clause=""),
        "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    }
    for spdx_id, body in bodies.items():
        name = names[spdx_id]
        for title in ("", name, f"The {name}", f"The {name} ({spdx_id})"):
            yield spdx_id, f"{title}\n{body}"

    for spdx_id, name in names.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for alias in {name, spdx_id, f"{spdx_id} License"}:
            yield spdx_id, f"License: {alias}"
            for parts in product(_SUBJECTS, _VERBS, _ARTICLES, [alias]):
                yield spdx_id, " ".join(parts)


def _license_names() -> dict[str, str]:
    names = {
        "MIT": "MIT License",
        "ISC": "ISC License",
        "0BSD": "BSD Zero Clause License",
        "BSD-2-Clause": "BSD 2-Clause License",
        "BSD-3-Clause": "BSD 3-Clause License",
        "Apache-2.0": "Apache License, Version 2.0",
        "MPL-2.0": "Mozilla Public License, Version 2.0",
        "CC0-1.0": "CC0 1.0 Universal",
        "Unlicense": "Unlicense",
    }
    for short_name, name, versions in _GNU_FAMILY:
        for version, suffix in product(versions, ("", "-only", "-or-later")):
            names[f"{short_name}-{version}{suffix}"] = (
                f"{name}, version {version}{suffix}"
            )
    for kind in _CC_KINDS:
        terms = "-".join(_CC_TERMS[term] for term in kind.split("-"))
        names[f"CC-{kind}-4.0"] = f"Creative Commons {terms} 4.0 International License"
    return names
