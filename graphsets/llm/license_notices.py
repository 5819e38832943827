"""Notice templates for detecting common licenses. Braces mark the key phrases that identify a license or its version."""

import re

# (SPDX identifier, license name as written in a one-line notice)
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("MIT-0", "the MIT No Attribution License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("ISC", "the ISC License"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-2.0", "the GNU General Public License, version 2.0"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("GPL-3.0", "the GNU General Public License, version 3.0"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    (
        "CC-BY-ND-4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    (
        "CC-BY-NC-SA-4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    (
        "CC-BY-NC-ND-4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
)

# (SPDX identifier, name, version) as written in the standard GNU license headers
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# (SPDX identifier, opening text of the license's published grant or standard header)
_GRANT_NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}."),
    *(
        (
            spdx,
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to {deal in the Software without restriction}, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            f"copies of the Software{suffix}",
        )
        for spdx, suffix in (
            ("MIT", ""),
            (
                "MIT",
                ", and to permit persons to whom the Software is furnished to {do so, subject to the following}",
            ),
            (
                "MIT-0",
                ", and to permit persons to whom the Software is furnished to {do so. THE SOFTWARE IS PROVIDED}",
            ),
        )
    ),
    (
        "LicenseRef-BSD-Style",
        "Redistribution and use in source and binary forms, {with or without modification, are permitted} provided "
        "that the following conditions are met",
    ),
    *(
        (
            spdx,
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            f"{{hereby granted{suffix}}}",
        )
        for spdx, suffix in (
            (
                "ISC",
                ", provided that the above copyright notice and this permission notice appear in all copies",
            ),
            ("0BSD", ". THE SOFTWARE IS PROVIDED"),
        )
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "{Eclipse Public License 2.0}",
    ),
    (
        "Unlicense",
        "This is {free and unencumbered software released into the public domain}.",
    ),
    *(
        (
            spdx,
            f"you can redistribute it and/or modify it under the terms of {{the GNU {name} Public License}} as "
            f"published by the Free Software Foundation, either {{version {version} of the License}}",
        )
        for spdx, name, version in _GNU_LICENSES
    ),
)

_SPDX_IDENTIFIERS = (
    *dict(_LICENSE_NAMES),
    "0BSD",
    "Unlicense",
    *(
        f"{spdx}-{suffix}"
        for spdx, _, _ in _GNU_LICENSES
        for suffix in ("only", "or-later")
    ),
)

_ANNOTATED_NOTICES = (
    *_GRANT_NOTICES,
    *(
        (spdx, f"{verb} {{under {name}}}")
        for spdx, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *((spdx, f"SPDX-{{License-Identifier: {spdx}}}") for spdx in _SPDX_IDENTIFIERS),
)

NOTICES = tuple(
    (spdx, re.sub("[{}]", "", text), re.findall("{(.*?)}", text))
    for spdx, text in _ANNOTATED_NOTICES
)
"""A `(license, text, names)` tuple per notice, where `names` lists its key phrases."""
