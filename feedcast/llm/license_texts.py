"""Wordings by which texts name their license.

Licenses have their SPDX names. A wording that leaves the version open has the name without
one, such as ``GPL`` or ``BSD``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

_LEADS = ("under", "under the terms of")
# Short names have more words before them, so that the notice says more.
_GRANTS = ("licensed under", "released under", "distributed under", "published under", "available under", "provided under",
           "offered under", "covered by", "governed by", "subject to", "SPDX-License-Identifier:")

# Names in running text; {v} stands for each version, and the SPDX name has it too.
_NAMES = (
    ("MIT", (), "the MIT License|an MIT license|the Expat License|the MIT/Expat license|MIT license"),
    ("ISC", (), "the ISC License|an ISC license|ISC license"),
    ("Zlib", (), "the zlib License|the zlib/libpng license|zlib license"),
    ("Unlicense", (), "the Unlicense|the Unlicense license"),
    ("0BSD", (), "the Zero-Clause BSD license|the BSD Zero Clause License|the 0BSD license"),
    ("BSD", (), "the BSD License|a BSD license|a BSD-style license|BSD license"),
    ("BSD-2-Clause", (), "the BSD 2-Clause License|the 2-clause BSD license|the two-clause BSD license|the Simplified BSD License|the FreeBSD License"),
    ("BSD-3-Clause", (), "the BSD 3-Clause License|the 3-clause BSD license|the three-clause BSD license|the New BSD License|"
                         "the Modified BSD License|the Revised BSD License"),
    ("BSD-4-Clause", (), "the BSD 4-Clause License|the 4-clause BSD license|the four-clause BSD license|the Original BSD License"),
    ("Apache", (), "the Apache License|the Apache Software License|an Apache license"),
    ("Apache-{v}", ("2.0", "1.1", "1.0"), "the Apache License, Version {v}|the Apache License {v}|the Apache License v{v}|the Apache {v} license|"
                                          "Apache License {v}|Apache {v}|the Apache Software License, Version {v}"),
    ("MPL", (), "the Mozilla Public License"),
    ("MPL-{v}", ("2.0", "1.1", "1.0"), "the Mozilla Public License, Version {v}|the Mozilla Public License, v. {v}|the Mozilla Public License {v}|"
                                       "the Mozilla Public License v{v}|the MPL {v}|MPL {v}|the MPL, version {v}"),
    ("EPL-{v}", ("2.0", "1.0"), "the Eclipse Public License, Version {v}|the Eclipse Public License {v}|the Eclipse Public License v{v}|"
                                "the Eclipse Public License - v {v}|the EPL {v}"),
    ("BSL-1.0", (), "the Boost Software License, Version 1.0|the Boost Software License 1.0|the Boost Software License"),
    ("CC0-1.0", (), "CC0 1.0|the CC0 1.0|a CC0 1.0|the Creative Commons CC0 1.0|the Creative Commons Zero|the CC0 license|a CC0 license"),
)
# SPDX name, name in full, and versions of the GNU licenses, with each version's SPDX form.
_GNU = (
    ("GPL", "General Public License", (("2", "2.0"), ("3", "3.0"))),
    ("LGPL", "Lesser General Public License", (("2.1", "2.1"), ("3", "3.0"))),
    ("AGPL", "Affero General Public License", (("3", "3.0"),)),
)
_GNU_NAMES = ("the GNU {full}, version {v}|the GNU {full} v{v}|the GNU {full} {v}|the {full}, version {v}|version {v} of the GNU {full}|"
              "the GNU {short}, version {v}|the GNU {short} v{v}|the GNU {short}v{v}|the {short}, version {v}|the {short} v{v}|"
              "the {short}v{v}|{short} version {v}|{short} v{v}|{short}v{v} license|the {short} {v}")
# Names that need no more than a tag or a heading.
_TAGS = ("MIT", "ISC", "Zlib", "Unlicense", "0BSD", "BSD", "GPL", "LGPL", "AGPL")
_TAG_LEADS = ("SPDX-License-Identifier:", "licensed under")
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-ND", "Attribution-NoDerivs"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
)
_BSD_BINARY = "in the documentation and/or other materials provided with the distribution."

# Passages of the licenses themselves and of their usual file headers.
_PASSAGES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
            'files (the "Software"), to deal in the Software without restriction'),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("BSD-2-Clause", f"{_BSD_BINARY} This software is provided by the copyright holders and contributors"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             'The software is provided "as is" and the author disclaims all warranties with regard to this software'),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
)


def _named(license: str, name: str) -> Iterator[tuple[str, str]]:
    for lead in _LEADS:
        yield license, f"{lead} {name}"
    if len(re.findall("[a-z0-9]+", name.lower())) < 4:
        for grant in _GRANTS:
            yield license, f"{grant} {name}"


def _wordings() -> Iterator[tuple[str, str]]:
    yield from _PASSAGES
    found = [(license.format(v=v), name.format(v=v)) for license, versions, names in _NAMES for v in versions or ("",) for name in names.split("|")]
    for short, full, versions in _GNU:
        found += [(short, f"the GNU {full}"), (short, f"the GNU {short}"), (short, f"the {short} license")]
        for version, spdx in versions:
            found += [(f"{short}-{spdx}", name.format(short=short, full=full, v=version)) for name in _GNU_NAMES.split("|")]
            for begin in ("either version", "version"):
                yield f"{short}-{spdx}", ("you can redistribute it and/or modify it under the terms of the GNU "
                                          f"{full} as published by the Free Software Foundation, {begin} {version} of the License")
    for kind, full in _CREATIVE_COMMONS:
        for v in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            found += [(f"CC-{kind}-{v}", f"{article} Creative Commons {full} {v}") for article in ("a", "the")]
            found += [(f"CC-{kind}-{v}", f"CC {kind} {v}"), (f"CC-{kind}-{v}", f"a CC {kind} {v}"), (f"CC-{kind}-{v}", f"the CC {kind} {v}")]
    found += [(license, license) for license in {license for license, _ in found} if re.search("[0-9]", license)]
    for license, name in found:
        yield from _named(license, name)
    for license in _TAGS:
        for lead in _TAG_LEADS:
            yield license, f"{lead} {license}"
        yield license, f"^{license} License"


NOTICES = tuple(dict.fromkeys(_wordings()))
