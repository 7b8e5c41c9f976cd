"""License name and notice templates used for license detection."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product, starmap

_WORD = re.compile(r"[a-zA-Z0-9\x80-\U0010FFFF]+")


def _words(text: str) -> list[str]:
    return [word.encode().lower().decode() for word in _WORD.findall(text)]


@dataclass(frozen=True)
class Template:
    """A license text template. Key phrases required for a match are enclosed in [brackets]."""

    label: str
    wording: str

    def __post_init__(self) -> None:
        if not self.phrases or not all(words for _, words in self.phrases):
            raise ValueError(
                f"the template for {self.label} needs key phrases with words"
            )

    @cached_property
    def words(self) -> list[str]:
        return _words(self.wording)

    @cached_property
    def phrases(self) -> list[tuple[int, list[str]]]:
        """The word offset and words of each key phrase."""
        return [
            (len(_words(self.wording[: match.start()])), _words(match[1]))
            for match in re.finditer(r"\[([^\]]*)\]", self.wording)
        ]


# Unversioned names of the most common license families.
FAMILY_NAMES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)

# Creative Commons license conditions, mapped from abbreviation to long-form spellings.
_CC_CONDITIONS = {
    "": [""],
    "-SA": ["-ShareAlike", "-Share Alike"],
    "-ND": ["-NoDerivatives", "-NoDerivs", "-No Derivatives", "-No Derivative Works"],
}
_CC_USES = {"": [""], "-NC": ["-NonCommercial", "-Non-Commercial"]}

# Versioned SPDX IDs are unambiguous; plain IDs match only after an SPDX-License-Identifier tag.
_VERSIONED_IDS = (
    "AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 "
    "EUPL-1.2 GFDL-1.3 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 ODbL-1.0"
).split()
_PLAIN_IDS = ("0BSD", "ISC", "MIT", "Unlicense", "Zlib")


def _generate_cc_templates() -> Iterator[Template]:
    for (use, use_names), (condition, condition_names) in product(
        _CC_USES.items(), _CC_CONDITIONS.items()
    ):
        label = f"cc-by{use}{condition}".lower()
        if use or condition:
            yield Template(label, f"Licensed under [CC BY{use}{condition}] 4.0")
        for terms in map("".join, product(use_names, condition_names)):
            name = f"Creative Commons Attribution{terms}"
            yield Template(
                label, f"licensed under a [{name}] 4.0 International License"
            )


_BSD_CLAUSES = """
[Redistribution and use in source and binary forms], with or without modification, are permitted
provided that the following conditions are met:

1. [Redistributions of source code must retain] the above copyright notice, this list of conditions
and the following disclaimer.

2. [Redistributions in binary form must reproduce] the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

# Multi-paragraph notices as they appear in file headers.
_FULL_NOTICES = {
    "mit": """
[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software [without restriction],
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and [this permission notice shall be included] in all copies or
substantial portions of the Software.

[THE SOFTWARE IS PROVIDED "AS IS"], WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED
""",
    "bsd-2-clause": f"""{_BSD_CLAUSES}
[THIS SOFTWARE IS PROVIDED] BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
""",
    "bsd-3-clause": f"""{_BSD_CLAUSES}
3. [Neither the name] of the copyright holder nor the names of its contributors may be used [to
endorse or promote] products derived from this software without specific prior written permission.
""",
    "apache-2.0": """
Licensed under the [Apache License, Version 2.0] (the "License"); [you may not use this file except
in compliance] with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

[Unless required by applicable law] or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND
""",
    **{f"gpl-{version}.0": f"""
This program is free software: you can redistribute it and/or modify it under the terms of the [GNU
General Public License] as published by the Free Software Foundation, [either version {version}] of
the License, or (at your option) any later version.

This program is [distributed in the hope that it will be useful], but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
""" for version in (2, 3)},
}

# License variants and the standard notices published by the license stewards.
NOTICES = (
    Template("gpl-2.0", "under the [GNU General Public License, version 2]"),
    Template("gpl-3.0", "under the [GNU General Public License, version 3]"),
    Template(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; [either version 2] of the License",
    ),
    Template(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, [either version 3] of the License",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("agpl", "under the terms of the [GNU Affero General Public License]"),
    Template("gfdl", "under the terms of the [GNU Free Documentation License]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the [Mozilla Public License]",
    ),
    Template("epl", "made available under the terms of the [Eclipse Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "[without restriction]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
    *_generate_cc_templates(),
    Template("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    Template("all-rights-reserved", "Copyright. [All rights reserved]"),
    *(
        Template(name.lower(), f"SPDX-License-Identifier: [{name}]")
        for name in _VERSIONED_IDS
    ),
    *(
        Template(name.lower(), f"[SPDX-License-Identifier: {name}]")
        for name in _PLAIN_IDS
    ),
    *starmap(Template, _FULL_NOTICES.items()),
)

TEMPLATES = FAMILY_NAMES + NOTICES
