"""Templates for common license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. Licenses in the same ``family`` have similar wording."""

    license: str
    family: str
    text: str


# SPDX identifiers, with the names and versions under which the licenses are cited.
_GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_CREATIVE_COMMONS_LICENSES = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
# Short declarations and a distinctive sentence from each license's standard notice.
_NOTICES = {
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ],
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ],
    "MPL-2.0": [
        "under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "CC0-1.0": ["under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "All-Rights-Reserved": ["All rights reserved"],
}

TEMPLATES = (
    *(
        LicenseTemplate(name, name, text)
        for name, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(name, "GNU", text)
        for name, kind, version in _GNU_LICENSES
        for text in (
            f"under the GNU {kind} Public License, version {version}",
            f"under the terms of the GNU {kind} Public License as published by the Free Software"
            f" Foundation, either version {version} of the License",
        )
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", "CC", text)
        for code, title in _CREATIVE_COMMONS_LICENSES
        for text in (f"CC {code} 4.0", f"Creative Commons {title} 4.0")
    ),
)
