"""Standard text of common license notices. Braces mark required phrases that must match verbatim."""

from __future__ import annotations

from itertools import product

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
    the {%s} as published by the Free Software Foundation, either {version %s} of the License, or (at
    your option) any later version."""
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
NUMBERED_LICENSES = {
    "Apache-2.0": "Apache License",
    "MPL-2.0": "Mozilla Public License",
}
# Licenses that are recognised by their SPDX tag alone.
OTHER_IDENTIFIERS = (
    "0BSD",
    "BSL-1.0",
    "EPL-1.0",
    "EPL-2.0",
    "LGPL-2.0",
    "MIT-0",
    "Zlib",
)
BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be
    used to {endorse or promote products} derived from this software without specific prior written
    permission."""
MIT_GRANT = """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice shall be included in all copies or substantial portions of the Software."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose {with or
    without fee} is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""
APACHE_HEADER = """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this
    file except in compliance with the License."""
MOZILLA_HEADER = "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."


def build_standard_notices() -> list[tuple[str, str]]:
    """Return ``(SPDX identifier, notice text)`` pairs for all supported licenses."""
    notices = [
        ("MIT", MIT_GRANT),
        ("MIT", "under the {MIT License}"),
        ("ISC", ISC_GRANT),
        ("Apache-2.0", APACHE_HEADER),
        ("Apache-2.0", "under the {Apache License, Version 2.0}"),
        ("MPL-2.0", MOZILLA_HEADER),
        ("BSD-2-Clause", BSD_CLAUSES),
        ("BSD-3-Clause", f"{BSD_CLAUSES} {BSD_ENDORSEMENT}"),
        (
            "Unlicense",
            "This is {free and unencumbered software} released into the public domain.",
        ),
        ("CC0-1.0", "{CC0 1.0 Universal}"),
        ("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    ]
    for spdx_id, (name, version) in GNU_LICENSES.items():
        notices += (spdx_id, GNU_HEADER % (name, version)), (
            spdx_id,
            f"under the {{{name}, version {version}}}",
        )
        notices += [
            (spdx_id, f"{{{name} {variant}}}") for variant in _version_variants(version)
        ]
    for spdx_id, name in NUMBERED_LICENSES.items():
        notices += [
            (spdx_id, f"{{{name} {variant}}}")
            for variant in _version_variants(spdx_id.rpartition("-")[2])
        ]
    for (code, name), version in product(
        CREATIVE_COMMONS.items(), CREATIVE_COMMONS_VERSIONS
    ):
        notices.append((f"CC-{code}-{version}", f"{{CC {code} {version}}}"))
        notices.append(
            (f"CC-{code}-{version}", f"{{Creative Commons {name} {version}}}")
        )
    spdx_ids = dict.fromkeys([*(spdx_id for spdx_id, _ in notices), *OTHER_IDENTIFIERS])
    return notices + [
        (spdx_id, f"{{SPDX-License-Identifier: {spdx_id}}}") for spdx_id in spdx_ids
    ]


def _version_variants(version: str) -> list[str]:
    """Return the spellings of a version that can follow a license name, treating 2 and 2.0 as equivalent."""
    short_version = version.removesuffix(".0")
    numbers = (
        [short_version]
        if "." in short_version
        else [short_version, f"{short_version}.0"]
    )
    return [
        numbers[-1],
        *(f"{prefix}{number}" for prefix in ("version ", "v") for number in numbers),
    ]
