"""Templates for standard licence notices, labelled by lower-case SPDX id."""

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The reference text for one variant of a licence notice."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    """Phrases from the text that must match exactly, because they distinguish similar licences."""


# Phrases that identify a licence family anywhere in a document.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_LICENCES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_OTHER_NAMES = {
    "apache-2.0": "Apache License, Version 2.0",
    "bsd-2-clause": "BSD 2-Clause License",
    "bsd-3-clause": "BSD 3-Clause License",
    "bsl-1.0": "Boost Software License, Version 1.0",
    "epl-2.0": "Eclipse Public License 2.0",
    "isc": "ISC License",
    "mit": "MIT License",
    "mpl-2.0": "Mozilla Public License 2.0",
}
_OTHER_NOTICES = (
    Template(
        "apache-2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
        ("endorse or promote",),
    ),
    Template(
        "cc0-1.0",
        "has waived all copyright and related or neighboring rights to this work",
        ("waived all copyright",),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
)


def _generate_templates() -> Iterator[Template]:
    yield from _OTHER_NOTICES
    for label, name in _OTHER_NAMES.items():
        yield Template(label, f"Licensed under the {name}", (name,))
    for label, name, version in _GNU_LICENCES:
        key_phrases = (name, f"version {version}")
        yield Template(
            label, f"Licensed under the {name}, version {version}", key_phrases
        )
        yield Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License",
            key_phrases,
        )
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        for version in ("3.0", "4.0"):
            for name in (f"CC {code} {version}", f"Creative Commons {terms} {version}"):
                yield Template(
                    f"cc-{code.lower()}-{version}", f"Licensed under {name}", (name,)
                )


TEMPLATES = tuple(_generate_templates())
