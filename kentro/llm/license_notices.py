"""Default phrases and templates for the license scan. Callers can pass their own lists."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

# (label, phrase) pairs. A phrase matches wherever its words appear consecutively.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Standard notices and unambiguous titles of widely used licenses.
_NOTICES = {
    "all-rights-reserved": ["All rights reserved."],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "www.apache.org/licenses/LICENSE-2.0",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "License: Apache 2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "2-Clause BSD",
        "3-Clause BSD",
    ],
    "cc0": [
        "CC0 1.0",
        "Creative Commons Zero",
        "creativecommons.org/publicdomain/zero",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License",
        "MPL 1.1",
        "MPL 2.0",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# Labels that are also license short names, and the declaration formats in which they appear.
_SHORT_NAMES = [
    "agpl",
    "apache",
    "bsd",
    "cc0",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
]
_STATEMENTS = [
    "SPDX-License-Identifier: {}",
    "licensed under {}",
    "licensed under the {}",
    "under the {} license",
    "under the terms of the {} license",
]

# Titles and versions of the GNU licenses, and their shared notice.
_GNU = {
    "agpl": ("GNU Affero General Public License", ["3.0"]),
    "gpl": ("GNU General Public License", ["2.0", "3.0"]),
    "lgpl": ("GNU Lesser General Public License", ["2.1", "3.0"]),
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation"
)

# Creative Commons versions, combinations of additional terms, and the full names of those terms.
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
_CC_TERMS = [["nc"], ["nc", "nd"], ["nc", "sa"], ["nd"], ["sa"]]
_CC_SPELLINGS = {
    "nc": ["NonCommercial", "Non-Commercial"],
    "nd": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
    "sa": ["ShareAlike", "Share Alike"],
}
_CC_ABBREVIATIONS = ["CC BY", "Creative Commons BY", "creativecommons.org/licenses/by"]


def _generate_templates() -> Iterator[tuple[str, str]]:
    for label, notices in _NOTICES.items():
        yield from ((label, notice) for notice in notices)
    for label, statement in itertools.product(_SHORT_NAMES, _STATEMENTS):
        yield label, statement.format(label)
    for label, (title, versions) in _GNU.items():
        yield from [
            (label, title),
            (label, _GNU_NOTICE.format(title)),
            (label, f"the GNU {label}"),
        ]
        for version in versions:
            yield label, f"{label} {version}"
            yield from (
                (label, template.format(f"{label}v{version[0]}"))
                for template in _STATEMENTS
            )
    # CC BY is a prefix of all its variants' names, so require a version or "License" after it.
    for name in ["Creative Commons Attribution", *_CC_ABBREVIATIONS]:
        yield from (
            ("cc-by", f"{name} {suffix}") for suffix in [*_CC_VERSIONS, "License"]
        )
    for terms in _CC_TERMS:
        label = "-".join(["cc-by", *terms])
        yield from ((label, "-".join([name, *terms])) for name in _CC_ABBREVIATIONS)
        for term_names in itertools.product(*map(_CC_SPELLINGS.get, terms)):
            yield label, "-".join(["Creative Commons Attribution", *term_names])


# (label, text) pairs, one per template.
TEMPLATES = tuple(_generate_templates())
