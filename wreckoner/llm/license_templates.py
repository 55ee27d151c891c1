"""Text templates for detecting common licences, labelled by SPDX identifier."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache


@dataclass(frozen=True)
class Template:
    """A licence text or notice. A matching passage must contain every word bigram in ``key``.

    Short notices need a key because they can differ between licences by only a word or two.
    """

    license: str
    category: str
    text: str
    key: str = ""


PUBLIC_DOMAIN = "public-domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
NO_DERIVATIVES = "no-derivatives"
NON_COMMERCIAL = "non-commercial"
PROPRIETARY = "proprietary"

# Ordered from least to most restrictive.
CATEGORIES = (
    PUBLIC_DOMAIN,
    PERMISSIVE,
    COPYLEFT,
    NO_DERIVATIVES,
    NON_COMMERCIAL,
    PROPRIETARY,
)

# Grant clauses and standard headers, as published by each licence's steward.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_GRANT = """Subject to the terms and conditions of this License, each Contributor hereby
grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright
license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense,
and distribute the Work and such Derivative Works in Source or Object form."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# SPDX identifier -> (category, aliases used in notices, licence text excerpts).
_LICENSES = {
    "MIT": (PERMISSIVE, ["MIT License"], [_MIT]),
    "ISC": (PERMISSIVE, ["ISC License"], [_ISC]),
    "BSD-2-Clause": (
        PERMISSIVE,
        ["2-Clause BSD License", "Simplified BSD License"],
        [_BSD_2],
    ),
    "BSD-3-Clause": (PERMISSIVE, ["3-Clause BSD License", "New BSD License"], [_BSD_3]),
    "Zlib": (PERMISSIVE, ["zlib License"], [_ZLIB]),
    "BSL-1.0": (PERMISSIVE, ["Boost Software License 1.0"], []),
    "Apache-2.0": (PERMISSIVE, ["Apache License 2.0"], [_APACHE_HEADER, _APACHE_GRANT]),
    "MPL-2.0": (COPYLEFT, ["Mozilla Public License 2.0"], [_MPL_HEADER]),
    "EPL-2.0": (COPYLEFT, ["Eclipse Public License 2.0"], []),
    "Unlicense": (PUBLIC_DOMAIN, [], [_UNLICENSE]),
    "CC0-1.0": (PUBLIC_DOMAIN, ["CC0", "Creative Commons Zero"], []),
}

_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
}

_CREATIVE_COMMONS = {
    "BY": (PERMISSIVE, "Attribution"),
    "BY-SA": (COPYLEFT, "Attribution-ShareAlike"),
    "BY-ND": (NO_DERIVATIVES, "Attribution-NoDerivatives"),
    "BY-NC": (NON_COMMERCIAL, "Attribution-NonCommercial"),
    "BY-NC-SA": (NON_COMMERCIAL, "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (NON_COMMERCIAL, "Attribution-NonCommercial-NoDerivatives"),
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_notice_templates(
    spdx_id: str, category: str, aliases: list[str]
) -> list[Template]:
    tag = f"SPDX-License-Identifier: {spdx_id}"
    return [Template(spdx_id, category, tag, tag)] + [
        Template(spdx_id, category, f"licensed {prefix} {name}", f"{prefix} {name}")
        for name in [spdx_id, *aliases]
        for prefix in ("under", "under the terms of")
    ]


@cache
def standard_templates() -> tuple[Template, ...]:
    rights_notice = "All rights reserved"
    templates = [
        Template(
            "LicenseRef-All-Rights-Reserved", PROPRIETARY, rights_notice, rights_notice
        )
    ]
    for spdx_id, (category, aliases, excerpts) in _LICENSES.items():
        templates += _build_notice_templates(spdx_id, category, aliases)
        templates += [Template(spdx_id, category, excerpt) for excerpt in excerpts]

    for acronym, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            spdx_id = f"{acronym}-{float(version)}"
            aliases = [
                f"{alias} {version}" for alias in (name, acronym, f"GNU {acronym}")
            ]
            templates += _build_notice_templates(
                spdx_id, COPYLEFT, [*aliases, f"{acronym}v{version}"]
            )
            header = _GNU_HEADER.format(name=name, version=version)
            templates.append(
                Template(spdx_id, COPYLEFT, header, f"{version} of the License")
            )
            templates.append(Template(spdx_id, COPYLEFT, aliases[0], aliases[0]))

    for code, (category, name) in _CREATIVE_COMMONS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            aliases = [f"Creative Commons {alias} {version}" for alias in (name, code)]
            templates += _build_notice_templates(
                f"CC-{code}-{version}", category, aliases
            )
    return tuple(templates)
