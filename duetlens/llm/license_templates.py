"""Text templates for common licences and their standard notices, keyed by SPDX identifier."""

from importlib.resources import files

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a
copy of the {name} along with this program.
"""

_NETWORK_CLAUSE = """
13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this
License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely
through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software. This Corresponding Source shall include the
Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant
to the following paragraph.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def _build_notices(name: str) -> tuple[str, ...]:
    return (
        f"Licensed under {name}",
        f"Released under {name}",
        f"This work is licensed under {name}",
    )


def _build_gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return _GNU.format(name=name, version=version), *_build_notices(
        f"the {name}, version {version}"
    )


def _build_affero_text(gpl_text: str) -> str:
    """Approximate the AGPL text by renaming the GPL, trimming its preamble and adding the network clause."""
    shared_text = (
        gpl_text[: gpl_text.index("To protect your rights")]
        + gpl_text[gpl_text.index("The precise terms") :]
    )
    renamed_text = shared_text.replace("GNU General", "GNU Affero General").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL"
    )
    return renamed_text.replace(
        "13. Use with the GNU Affero General Public License.", _NETWORK_CLAUSE
    )


def _build_creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    return *_build_notices(f"CC {code} 4.0"), *_build_notices(
        f"a Creative Commons {name} 4.0 International License"
    )


_TEMPLATES_BY_LICENSE = {
    "MIT": (_MIT, *_build_notices("the MIT License")),
    "Apache-2.0": (_APACHE, *_build_notices("the Apache License, Version 2.0")),
    "BSD-2-Clause": (
        _BSD.format(third_clause=""),
        *_build_notices("the BSD 2-Clause License"),
    ),
    "BSD-3-Clause": (
        _BSD.format(third_clause=_NO_ENDORSEMENT),
        *_build_notices("the BSD 3-Clause License"),
    ),
    "GPL-2.0": _build_gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_templates("GNU General Public License", "3"),
    "LGPL-2.1": _build_gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_templates("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _build_gnu_templates("GNU Affero General Public License", "3"),
    "MPL-2.0": (_MOZILLA, *_build_notices("the Mozilla Public License 2.0")),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}

# Includes older licence versions so that they are not misclassified as newer ones.
_FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in (files(__package__) / "license_texts").iterdir()
    if file.name.endswith(".txt")
}

# (SPDX identifier, template text) pairs. A licence can have multiple templates.
TEMPLATES = (
    *(
        (name, text)
        for name, texts in _TEMPLATES_BY_LICENSE.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ),
    *sorted(_FULL_TEXTS.items()),
    ("AGPL-3.0", _build_affero_text(_FULL_TEXTS["GPL-3.0"])),
)
