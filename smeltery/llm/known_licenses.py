"""Common licenses, file headers and one-line notices, with their SPDX identifiers.

Short licenses are stored in full; long ones such as the GPL are stored as digests.
"""

from __future__ import annotations

from itertools import product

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

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

#: The standard text of each license, without its title or copyright line.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "Zlib": _ZLIB,
}

#: Standard license headers for source files.
LICENSE_HEADERS = {"Apache-2.0": _APACHE_HEADER, "MPL-2.0": _MPL_HEADER}

#: The `licenses.canonical_digest` of each long license as published. Licenses with an appendix are
#: also listed without it, truncated both after and before "END OF TERMS AND CONDITIONS".
LONG_LICENSE_DIGESTS = {
    "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2": "Apache-2.0",
    "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa": "Apache-2.0",
    "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1": "Apache-2.0",
    "5f57d6b61084743b67446ff3e70e44dffcfa2c06c2d4c951b32fe38987af371a": "Artistic-1.0-Perl",
    "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf": "CC0-1.0",
    "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9": "GFDL-1.2",
    "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103": "GFDL-1.3",
    "8d7b6513ec44fe18503ceaeebd256daabb73f38e97cbff7b4820175996051597": "GPL-1.0",
    "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911": "GPL-1.0",
    "ac75feb5a9de76b37b1837142552adec4ab94813e23b2356424b64fadd4e548d": "GPL-1.0",
    "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367": "GPL-2.0",
    "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370": "GPL-2.0",
    "61c7594478130a1142eb250d89fafcca97fdbdfd932a922a1164815dcea8d299": "GPL-2.0",
    "0ca57fe0f42f95e1d5143885176889b56e96db8ca78848c56662fe47b6955654": "GPL-3.0",
    "38ff74dacee7987c69acbd87ef82c7854215b42f41453abbf31a150025907a3b": "GPL-3.0",
    "af03cab50f9ca77b9b8f3c832f12bf0abb7392d961bbe0504e7e0289f2ae4bb1": "GPL-3.0",
    "e43923c76919f9b75b46bcc51c06a20dee05448dcf544403007b9fcfb282e09f": "LGPL-2.0",
    "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674": "LGPL-2.0",
    "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48": "LGPL-2.0",
    "4e1e3e9cd73c69530de9be8b40e9c7cd22f65a2c41687179891e336be3b83495": "LGPL-2.1",
    "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9": "LGPL-2.1",
    "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123": "LGPL-2.1",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0",
    "b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7": "MPL-1.1",
    "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d": "MPL-2.0",
}

#: Aliases used for each license in titles and notices, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "Zlib": ("zlib License",),
}

#: A notice consists of a subject, a verb, an optional article and a license name.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_ARTICLES = ("", "the")

RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"


def get_license_variants() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for all bundled license texts, headers and notices."""
    variants = [(RIGHTS_RESERVED, "All rights reserved."), *LICENSE_TEXTS.items()]
    variants += LICENSE_HEADERS.items()
    for spdx_id, names in LICENSE_NAMES.items():
        variants.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        notices = product(NOTICE_SUBJECTS, NOTICE_VERBS, _ARTICLES, (spdx_id, *names))
        variants += [(spdx_id, " ".join(notice)) for notice in notices]
        if spdx_id in LICENSE_TEXTS:
            titled_texts = product(_ARTICLES, names, [LICENSE_TEXTS[spdx_id]])
            variants += [(spdx_id, " ".join(parts)) for parts in titled_texts]
    return variants
