"""Notice templates for common public licenses."""

# Maps each SPDX identifier to the names used for that license in notices.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "ISC": ("the ISC License",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
}

# Phrases that precede the license name in a notice.
LICENSE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

# Standard clauses from the license texts, plus the "All rights reserved" notice.
CLAUSES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": (
        "you may not use this file except in compliance with the License. You may obtain a copy"
        " of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission"
    ),
    "GPL-2.0": (
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License"
    ),
    "GPL-3.0": (
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# All templates as (license ID, text) pairs.
TEMPLATES = (
    *CLAUSES.items(),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ),
    *(
        (license_id, f"{prefix} {name}")
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in LICENSE_PREFIXES
    ),
)
