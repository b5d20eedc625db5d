"""Text templates for detecting well-known licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """One variant of a license statement. Matching ignores case and punctuation."""

    license: str
    text: str


# Official license texts and standard notices, as published.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# The short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-line statements.
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"the {name}, version {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{short}-{version}", name)
        for short, long in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {short} {version}", f"a Creative Commons {long} {version}")
    ),
)

TEMPLATES = (
    *(LicenseTemplate(*entry) for entry in _NOTICES.items()),
    *(
        LicenseTemplate(spdx, _GNU_NOTICE.format(name=name, version=version))
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(spdx, f"{prefix} {name}")
        for spdx, name in _LICENSE_NAMES
        for prefix in ("under", "under the terms of")
    ),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(_LICENSE_NAMES)
    ),
)
