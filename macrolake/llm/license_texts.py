"""Wordings that put a text under a license. Braces mark the words that name the license; they must be there as written."""

from __future__ import annotations

_CC = "Creative Commons Attribution"
#: Usual names of each license. A name without a version stands for any version.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Software License 2.0", "Apache Software License, Version 2.0"),
    "Apache": ("Apache License",),
    "MIT": ("MIT License", "MIT/X11 License", "Expat License"),
    "BSD": ("BSD License", "BSD-style License"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "GPL-2.0": ("version 2 of the GNU General Public License", "GNU General Public License, version 2", "GNU General Public License v2", "GNU General Public License v2.0", "GNU GPL version 2", "GNU GPL v2", "GNU GPLv2", "GPL version 2", "GPL v2", "GPLv2", "GPL-2.0"),
    "GPL-3.0": ("version 3 of the GNU General Public License", "GNU General Public License, version 3", "GNU General Public License v3", "GNU General Public License v3.0", "GNU GPL version 3", "GNU GPL v3", "GNU GPLv3", "GPL version 3", "GPL v3", "GPLv3", "GPL-3.0"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "LGPL-2.1": ("version 2.1 of the GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL version 2.1", "LGPL v2.1", "LGPLv2.1", "LGPL-2.1"),
    "LGPL-3.0": ("version 3 of the GNU Lesser General Public License", "GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "GNU Lesser General Public License v3.0", "GNU LGPL version 3", "LGPL v3", "LGPLv3", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
    "AGPL-3.0": ("version 3 of the GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "GNU Affero General Public License v3.0", "GNU AGPL version 3", "AGPL v3", "AGPLv3", "AGPL-3.0"),
    "MPL": ("Mozilla Public License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL v2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons Zero", "Creative Commons CC0"),
    "CC-BY-4.0": ("CC BY 4.0", f"{_CC} 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", f"{_CC}-ShareAlike 4.0", f"{_CC}-Share Alike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", f"{_CC}-NonCommercial 4.0", f"{_CC}-Non Commercial 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", f"{_CC}-NoDerivatives 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", f"{_CC}-NonCommercial-ShareAlike 4.0"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0", f"{_CC}-NonCommercial-NoDerivatives 4.0"),
}
#: What stands before a name where a text is put under the license.
LEADS = ("under the", "under", "under a", "under an", "under the terms of the", "under the terms of", "subject to the terms of the")

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU %s Public License}
    as published by the Free Software Foundation, either {version %s} of the License, or (at your option) any later version."""
_GNU_HEADER_ONLY = """This program is free software; you can redistribute it and/or modify it under the terms of the {GNU %s Public License}
    {version %s} as published by the Free Software Foundation."""
_GNU_WARRANTY = """ This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU %s Public License for more details."""
_GNU_TITLE = "{GNU %s PUBLIC LICENSE Version %s}, %s"
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""
_CC_TITLE = """{%s 4.0 International} Public License By exercising the Licensed Rights (defined below), You accept and agree to be
    bound by the terms and conditions of this"""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
    merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
    to do so"""
_APACHE = 'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance with the License.'


def _gnu(name: str, version: str, date: str) -> tuple[str, ...]:
    header = _GNU_HEADER % (name, version)
    only = _GNU_HEADER_ONLY % (name, version)
    return header, only, header + _GNU_WARRANTY % name, only + _GNU_WARRANTY % name, _GNU_TITLE % (name, version, date)


#: Standard headers, permission texts, and the openings by which whole license texts are found.
PASSAGES = {
    "Apache-2.0": (
        _APACHE,
        _APACHE + """ You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law
            or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
            CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
            limitations under the License.""",
        """{Apache License Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND
            DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use, reproduction, and distribution""",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        _MIT,
        _MIT + """, subject to the following conditions: The above copyright notice and this permission notice shall be included in all
            copies or substantial portions of the Software.""",
    ),
    "BSD-2-Clause": (_BSD,),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        _BSD + """ 3. {Neither the name} of the copyright holder nor the names of its contributors may be used to endorse or promote
            products derived from this software without specific prior written permission.""",
    ),
    "GPL-2.0": _gnu("General", "2", "June 1991"),
    "GPL-3.0": _gnu("General", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007"),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not distributed
            with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        """{Mozilla Public License Version 2.0} 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates,
            contributes to the creation of, or owns Covered Software.""",
    ),
    "CC0-1.0": (
        "Dedicated to the public domain",
        """{CC0 1.0 Universal} CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES. DISTRIBUTION OF THIS
            DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP.""",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    "CC-BY-4.0": (_CC_TITLE % "Attribution",),
    "CC-BY-SA-4.0": (_CC_TITLE % "Attribution-ShareAlike",),
    "CC-BY-NC-4.0": (_CC_TITLE % "Attribution-NonCommercial",),
    "CC-BY-ND-4.0": (_CC_TITLE % "Attribution-NoDerivatives",),
    "CC-BY-NC-SA-4.0": (_CC_TITLE % "Attribution-NonCommercial-ShareAlike",),
    "CC-BY-NC-ND-4.0": (_CC_TITLE % "Attribution-NonCommercial-NoDerivatives",),
    "All rights reserved": ("All rights reserved",),
}


def notices() -> dict[str, tuple[str, ...]]:
    """All wordings of each license."""
    short = {k: ["{%s %s}" % (lead, name) for name in names for lead in LEADS] + ["{SPDX-License-Identifier: %s}" % k] for k, names in NAMES.items()}
    return {k: (*short.get(k, ()), *PASSAGES.get(k, ())) for k in {**NAMES, **PASSAGES}}
