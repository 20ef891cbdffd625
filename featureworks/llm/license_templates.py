"""Text templates for detecting common public licenses: short notices and distinctive clauses."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """One text variant of a license notice. ``license`` is the SPDX identifier where one exists."""

    license: str
    category: str
    text: str


# Each entry is (license, category, *template texts).
_LICENSE_TEXTS = (
    ("all-rights-reserved", "reserved", "All rights reserved."),
    (
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "CC0-1.0",
        "public_domain",
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to",
    ),
    (
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MIT",
        "permissive",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    (
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# The GNU licenses: identifier, name and version.
_GNU = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)

# The Creative Commons licenses: short name, long name and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)

TEMPLATES = (
    *(
        LicenseTemplate(name, category, text)
        for name, category, *texts in _LICENSE_TEXTS
        for text in texts
    ),
    *(
        LicenseTemplate(identifier, "copyleft", text)
        for identifier, name, version in _GNU
        for text in (
            f"under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, either version {version}",
        )
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-{version}", category, text)
        for short_name, long_name, category in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for text in (
            f"CC {short_name} {version}",
            f"Creative Commons {long_name} {version}",
        )
    ),
)
