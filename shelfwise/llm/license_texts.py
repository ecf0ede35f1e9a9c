"""Wordings of common licence notices, by SPDX identifier where there is one.

Close relatives are all here, since a notice is named after the most similar wording.
"""

from __future__ import annotations

from itertools import product

#: How the terms of Creative Commons licences have been spelt.
TERMS = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
         "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"]}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
GNU = [("GPL", "General", ["1", "2", "3"]), ("LGPL", "Library General", ["2"]), ("LGPL", "Lesser General", ["2.1", "3"]),
       ("AGPL", "Affero General", ["3"])]

MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
             "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
             "Software, and to permit persons to whom the Software is furnished to do so")
MIT_REST = (" The above copyright notice and this permission notice shall be included in all copies or substantial portions "
            "of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
            "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
            "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
            "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
            "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
             "the following conditions are met:")
BSD_COPIES = (" 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
              "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
              "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
              "distribution.")
BSD_ADVERTS = (" 3. All advertising materials mentioning features or use of this software must display the following "
               "acknowledgement: This product includes software developed by the organization.")
BSD_NAMES = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted")


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        names = ["-".join(parts) for parts in product(*(TERMS[t] for t in code.split("-")))]
        for name in names:
            found.append((f"CC-{code}", f"This work is licensed under a Creative Commons {name} License."))
            found.append((f"CC-{code}", f"distributed under the terms of the Creative Commons {name} License"))
        for version, area in CC_VERSIONS.items():
            found.append((f"CC-{code}-{version}", f"Licensed under CC {code} {version}."))
            found += [(f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {area} License.")
                      for name in names]
    return found


def _gnu() -> list[tuple[str, str]]:
    found = []
    for code, kind, versions in GNU:
        name = f"GNU {kind} Public License"
        free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
        for version in versions:
            license_id = f"{code}-{version if '.' in version else version + '.0'}"
            found += [
                (license_id, f"This work is licensed under the {name}, version {version}."),
                (f"{license_id}-only", f"{free} version {version} as published by the Free Software Foundation."),
                (f"{license_id}-only", f"{free} as published by the Free Software Foundation, version {version}."),
                (f"{license_id}-or-later", f"{free} as published by the Free Software Foundation, either version {version} of "
                                           "the License, or (at your option) any later version."),
            ]
    return found


TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", MIT_GRANT + ", subject to the following conditions:"),
    ("MIT", MIT_GRANT + ", subject to the following conditions:" + MIT_REST),
    ("MIT-0", MIT_GRANT + "."),
    ("ISC", ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", ISC_GRANT + "."),
    ("BSD", BSD_GRANT),
    ("BSD-2-Clause", BSD_GRANT + BSD_COPIES),
    ("BSD-3-Clause", BSD_GRANT + BSD_COPIES + " 3." + BSD_NAMES),
    ("BSD-4-Clause", BSD_GRANT + BSD_COPIES + BSD_ADVERTS + " 4." + BSD_NAMES),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    *_gnu(),
    ("GFDL-1.2-or-later", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU "
                          "Free Documentation License, Version 1.2 or any later version published by the Free Software "
                          "Foundation"),
    ("GFDL-1.3-or-later", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU "
                          "Free Documentation License, Version 1.3 or any later version published by the Free Software "
                          "Foundation"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
                "not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *_creative_commons(),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("proprietary", "All rights reserved."),
]
