"""License notice templates used by the scanner."""

from __future__ import annotations

from dataclasses import dataclass

# Every template has one of these keywords in an essential phrase, so only the text around them needs scanning.
# Short keywords must match as whole words, delimited by any non-letter (including an underscore).
PREFILTER_PATTERN = (
    r"licen[cs]|copyright|reserved|permission|redistribut|unencumbered|identifier|restriction|permitted"
    r"|(?:^|[^a-z])(?:cc0?|commons|fee)(?:[^a-z]|$)"
)


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice's standard `wording`. The `essential` phrases distinguish similar licenses and must match exactly."""

    license: str
    wording: str
    essential: tuple[str, ...]


# SPDX identifiers of common public licenses, mapped to the names used in short notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
}

# Opening sentences of the full license texts and their standard headers.
_PREAMBLE_TEMPLATES = (
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "provided that"),
    ),
    LicenseTemplate(
        "LicenseRef-BSD-Family",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    *[
        LicenseTemplate(
            f"GPL-{version}.0",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            f"by the Free Software Foundation, either version {version} of the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ],
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "All rights reserved.",
        ("All rights reserved",),
    ),
)

STANDARD_TEMPLATES = (
    *[
        LicenseTemplate(
            spdx_id,
            f"{verb} under {name}",
            (name.removeprefix("the ").removeprefix("a "),),
        )
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ],
    # A single edit puts a four-word notice below the similarity threshold, so each extra verb needs its own template.
    *[
        LicenseTemplate("CC0-1.0", f"{verb} under CC0 1.0", ("CC0 1.0",))
        for verb in ("Published", "Available", "Distributed")
    ],
    *[
        LicenseTemplate(
            spdx_id, f"SPDX-License-Identifier: {spdx_id}", (f"Identifier: {spdx_id}",)
        )
        for spdx_id in _LICENSE_NAMES
    ],
    *_PREAMBLE_TEMPLATES,
)
