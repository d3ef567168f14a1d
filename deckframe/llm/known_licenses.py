"""Texts that licences are recognised by: full texts, file headers and short notices, by SPDX identifier."""

from __future__ import annotations

import re
from pathlib import Path

# Short notices as their authors ask for them.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
_GNU_GRANT = ("This {kind} is free software; you can redistribute it and/or modify it under the terms of the {name} "
              "as published by the Free Software Foundation; either version {version} of the License, or (at your "
              "option) any later version.")
_GNU_WARRANTY = (" This {kind} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                 "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for "
                 "more details. You should have received a copy of the {name} along with this {kind}")
_GNU_ENDS = ("", _GNU_WARRANTY + ". If not, see <https://www.gnu.org/licenses/>.",
             _GNU_WARRANTY + "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, "
                             "Boston, MA 02110-1301 USA.",
             _GNU_WARRANTY + "; if not, write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, "
                             "Boston, MA 02111-1307 USA.")
_GNU = {
    "GPL-1.0": ("program", "GNU General Public License", "1"),
    "GPL-2.0": ("program", "GNU General Public License", "2"),
    "GPL-3.0": ("program", "GNU General Public License", "3"),
    "LGPL-2.0": ("library", "GNU Library General Public License", "2"),
    "LGPL-2.1": ("library", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "GNU Affero General Public License", "3"),
}
# Licences that repeat another one's text but for their name and these clauses.
_NONCOMMERCIAL = """ NonCommercial means not primarily intended for or directed towards commercial advantage or monetary
    compensation. Reproduce and Share the Licensed Material, in whole or in part, for NonCommercial purposes only;
    produce, reproduce, and Share Adapted Material for NonCommercial purposes only."""
_NODERIVATIVES = " Produce and reproduce, but not Share, Adapted Material."
_DERIVED = {
    "CC-BY-NC-4.0": ("CC-BY-4.0", "Attribution 4.0", "Attribution-NonCommercial 4.0", _NONCOMMERCIAL),
    "CC-BY-ND-4.0": ("CC-BY-4.0", "Attribution 4.0", "Attribution-NoDerivatives 4.0", _NODERIVATIVES),
    "CC-BY-NC-ND-4.0": ("CC-BY-4.0", "Attribution 4.0", "Attribution-NonCommercial-NoDerivatives 4.0",
                        _NONCOMMERCIAL + _NODERIVATIVES),
    "CC-BY-NC-SA-4.0": ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0", "Attribution-NonCommercial-ShareAlike 4.0",
                        _NONCOMMERCIAL),
    "AGPL-3.0": ("GPL-3.0", "GNU General Public License", "GNU Affero General Public License",
                 """ Remote Network Interaction. If you modify the Program, your modified version must prominently offer
                 all users interacting with it remotely through a computer network an opportunity to receive the
                 Corresponding Source of your version from a network server at no charge."""),
}


def full_texts() -> dict[str, str]:
    """The whole text of each licence."""
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8", "replace")
             for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return texts | {name: texts[base].replace(old, new).replace(old.upper(), new.upper()) + clauses
                    for name, (base, old, new, clauses) in _DERIVED.items()}


def known_texts() -> list[tuple[str, str]]:
    """``license, text`` of everything that a licence is recognised by, without the lines that name the holders."""
    gnu = [(license, end.format(kind=kind, name=name, version=version)) for end in
           (_GNU_GRANT + end for end in _GNU_ENDS) for license, (kind, name, version) in _GNU.items()]
    texts = [(license, re.sub(r"(?im)^\W*copyright \(c\).*", "", text)) for license, text in full_texts().items()]
    return [*NOTICES.items(), *_HEADERS.items(), *gnu, *texts]
