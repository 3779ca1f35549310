"""Standard license texts and file headers, by SPDX identifier.

Of the long licenses these are the header that files carry, which most of them
also quote at their end, or else a sentence that only this license has.
"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """
_BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization. """
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu_header(work: str, license_name: str, version: str) -> str:
    return f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{license_name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {license_name} for more details."""


def _creative_commons(terms: str) -> str:
    return f"""By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
conditions of this Creative Commons {terms} 4.0 International Public License ("Public License")."""


TEXTS = {
    "AGPL-3.0": [_gnu_header("program", "Affero General Public License", "3")],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "BSD-2-Clause": [_BSD_TERMS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_TERMS + "3. " + _BSD_NAMES + _BSD_DISCLAIMER],
    "BSD-4-Clause": [_BSD_TERMS + _BSD_ADVERTISING + "4. " + _BSD_NAMES + _BSD_DISCLAIMER],
    "CC-BY-4.0": [_creative_commons("Attribution"), "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": [
        _creative_commons("Attribution-NonCommercial"),
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        _creative_commons("Attribution-ShareAlike"),
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": [
        """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights
        (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of
        authorship and/or a database (each, a "Work").""",
    ],
    "GPL-2.0": [
        _gnu_header("program", "General Public License", "2"),
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License version 2 as published by the Free Software Foundation.""",
    ],
    "GPL-3.0": [_gnu_header("program", "General Public License", "3")],
    "ISC": [_ISC],
    "LGPL-2.1": [_gnu_header("library", "Lesser General Public License", "2.1")],
    "LGPL-3.0": [
        _gnu_header("library", "Lesser General Public License", "3"),
        _gnu_header("program", "Lesser General Public License", "3"),
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the
        GNU General Public License, supplemented by the additional permissions listed below.""",
    ],
    "MIT": [_MIT, "Licensed under the MIT License."],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
}
