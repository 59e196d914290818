"""Notices and distinctive passages of common public licenses, labeled by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license when found in a document."""

    license: str
    text: str


# Excerpts from the license texts and their recommended notices.
_PASSAGES = (
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: 1. Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission",
    ),
    LicenseTemplate(
        "ISC",
        "distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# License names as they appear after phrases such as "licensed under" or "released under".
_NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "ISC": "the ISC License",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
}
_GNU_LICENCES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

COMMON_TEMPLATES = (
    *_PASSAGES,
    *(LicenseTemplate(spdx, f"under {name}") for spdx, name in _NAMES.items()),
    *(
        LicenseTemplate(spdx, notice)
        for spdx, (name, version) in _GNU_LICENCES.items()
        for notice in (
            f"under the {name}, version {version}",
            f"{name} as published by the Free Software Foundation, either version {version}",
        )
    ),
    *(
        LicenseTemplate(f"CC-{terms}-4.0", notice)
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
        for notice in (f"CC {terms} 4.0", f"Creative Commons {name} 4.0")
    ),
)
