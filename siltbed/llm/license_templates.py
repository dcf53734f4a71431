"""Default phrases and templates for the license scan."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Matches a word after ASCII lowercasing: digits, a-z and any non-ASCII character. Java's regex engine is many
# times slower if the same character class is written as a negation of the separators.
WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"


def tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice that identifies the license `label`.

    Templates in the same `family` differ by only a word or two, so a block gets only the label of the best match.
    """

    label: str
    family: str
    text: str

    @property
    def tokens(self) -> frozenset[str]:
        return frozenset(tokenize(self.text))


# License names mapped to labels. A name matches wherever its words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The customary one-line notices of common licenses, and the opening words of their standard headers.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "Released under the MIT License."),
    LicenseTemplate("mit", "mit", "Licensed under the MIT License."),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("gpl", "gnu", "Licensed under the GNU General Public License"),
    LicenseTemplate(
        "lgpl", "gnu", "Licensed under the GNU Lesser General Public License"
    ),
    LicenseTemplate(
        "agpl", "gnu", "Licensed under the GNU Affero General Public License"
    ),
    *(
        LicenseTemplate(
            label,
            "gnu",
            f"free software: you can redistribute it and/or modify it under the terms of the GNU {variant} "
            "General Public License as published by the Free Software Foundation",
        )
        for label, variant in (("gpl", ""), ("lgpl", "Lesser"), ("agpl", "Affero"))
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0", "cc", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        LicenseTemplate(f"cc-{short_name}", "cc", notice)
        for short_name, terms in (
            ("by", "Attribution"),
            ("by-sa", "Attribution-ShareAlike"),
            ("by-nd", "Attribution-NoDerivatives"),
            ("by-nc", "Attribution-NonCommercial"),
            ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
            ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
        )
        for notice in (
            f"Licensed under CC {short_name} 4.0",
            f"Creative Commons {terms} 4.0 International",
        )
    ),
    LicenseTemplate(
        "all-rights-reserved", "all-rights-reserved", "All rights reserved."
    ),
)
