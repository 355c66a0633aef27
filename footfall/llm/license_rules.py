"""Signatures of licenses in running text, as an ordered list of rules.

A signature is a regular expression over lower-case words with single spaces in
between; its first word is plain and serves as the keyword that must occur before
the expression is tried, so signatures begin at a word that is rare in other texts. Names with versions are written once per family and
expanded to one rule for each name, version and wording.

The order of the rules is their priority: words of the license texts themselves,
then addresses, names with a version, names alone, and weak hints.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Words that a signature can span at most.
LONGEST = 24


class Rule(NamedTuple):
    """``weight`` is how sure the signature makes it that the license applies, from 0 to 1."""

    keyword: str
    pattern: str
    label: str
    weight: float


#: Words of license texts and notices.
TEXTS = """
mit            | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0          | permission is hereby granted free of charge to any person obtaining a copy of this software to deal in the software without restriction
boost          | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
font           | permission is hereby granted free of charge to any person obtaining a copy of the font software
isc            | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
hpnd           | permission to use copy modify and distribute this software and its documentation for any purpose
mit            | software is provided as is without warranty of any kind express or implied
bsd            | redistribution and use in source and binary forms with or without modification are permitted
bsd            | redistributions of source code must retain the above copyright notice
bsd            | redistributions in binary form must reproduce the above copyright notice
bsd-3-clause   | neither the name of .{1,80}? nor the names of its contributors may be used to endorse
bsd-4-clause   | all advertising materials mentioning features or use of this software must display
zlib           | altered source versions must be plainly marked as such
zlib           | software is provided as is without any express or implied warranty in no event will the authors be held liable
gpl            | program is free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl           | library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license
gpl            | program is distributed in the hope that it will be useful but without any warranty
fdl            | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
apache-2.0     | file except in compliance with the license you may obtain a copy of the license at
mpl-2.0        | source code form is subject to the terms of the mozilla public license v 2 0
epl            | program and the accompanying materials are made available under the terms of the eclipse public license
unlicense      | free and unencumbered software released into the public domain
cc0            | person who associated a work with this deed has dedicated the work to the public domain
wtfpl          | everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed
gpl            | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
ms-pl          | license governs use of the accompanying software if you use the software you accept this license
ofl            | font software is licensed under the sil open font license
proprietary    | (?:unauthorized|unauthorised) copying of this file via any medium is strictly prohibited
proprietary    | part of this (?:publication|book|work|document) may be reproduced
proprietary    | reproduction in whole or in part without (?:written )?permission is prohibited
proprietary    | not to be (?:reproduced|redistributed|copied) without (?:prior )?(?:written )?permission
"""

#: Addresses, their punctuation read as spaces.
ADDRESSES = """
apache-2.0     | apache org licenses license 2 0
mit            | opensource org licen[cs]es?(?: license)? mit
bsd-3-clause   | opensource org licen[cs]es? bsd 3 clause
bsd-2-clause   | opensource org licen[cs]es? bsd 2 clause
mpl-2.0        | mozilla org mpl 2 0
mpl            | mozilla org mpl
gpl            | gnu org licenses gpl
lgpl           | gnu org licenses lgpl
agpl           | gnu org licenses agpl
fdl            | gnu org licenses fdl
gpl            | gnu org copyleft gpl
epl-2.0        | eclipse org legal epl 2 0
epl-1.0        | eclipse org legal epl v10
cc0            | creativecommons org publicdomain zero 1 0
public-domain  | creativecommons org publicdomain mark 1 0
boost          | boost org license 1 0
ofl            | scripts sil org ofl
unlicense      | unlicense org
wtfpl          | wtfpl net
"""

#: Label, names and versions of licenses that come in versions.
FAMILIES = """
gpl      | gnu general public licen[cs]e; general public licen[cs]e; gnu gpl; gpl                          | 1.0 2.0 3.0
lgpl     | gnu lesser general public licen[cs]e; lesser general public licen[cs]e; gnu library general public licen[cs]e; gnu lgpl; lgpl | 2.0 2.1 3.0
agpl     | gnu affero general public licen[cs]e; affero general public licen[cs]e; gnu agpl; agpl          | 1.0 3.0
fdl      | gnu free documentation licen[cs]e; gfdl                                                        | 1.1 1.2 1.3
apache   | apache software licen[cs]e; apache licen[cs]e; apache                                          | 1.0 1.1 2.0
mpl      | mozilla public licen[cs]e; mpl                                                                 | 1.0 1.1 2.0
epl      | eclipse public licen[cs]e; epl                                                                 | 1.0 2.0
eupl     | european union public licen[cs]e; eupl                                                         | 1.0 1.1 1.2
cddl     | common development and distribution licen[cs]e; cddl                                           | 1.0 1.1
osl      | open software licen[cs]e; osl                                                                  | 1.0 2.0 2.1 3.0
afl      | academic free licen[cs]e; afl                                                                  | 1.1 2.0 2.1 3.0
artistic | artistic licen[cs]e                                                                            | 1.0 2.0
cecill   | cecill                                                                                         | 1.0 2.0 2.1
lppl     | latex project public licen[cs]e; lppl                                                          | 1.0 1.1 1.2 1.3
ofl      | sil open font licen[cs]e; open font licen[cs]e                                                 | 1.0 1.1
odbl     | open database licen[cs]e; odbl                                                                 | 1.0
boost    | boost software licen[cs]e                                                                      | 1.0
python   | python software foundation licen[cs]e; psf licen[cs]e                                          | 2.0
php      | php licen[cs]e                                                                                 | 3.0
zpl      | zope public licen[cs]e                                                                         | 2.0 2.1
"""

#: Licenses known by name alone.
NAMES = """
mit            | mit licen[cs]ed?
mit            | expat licen[cs]e
bsd-2-clause   | bsd 2 clause
bsd-3-clause   | bsd 3 clause
bsd-4-clause   | bsd 4 clause
bsd-2-clause   | simplified bsd licen[cs]e
bsd-3-clause   | (?:new|revised|modified) bsd licen[cs]e
bsd            | bsd(?: style)? licen[cs]e
isc            | isc licen[cs]e
zlib           | zlib licen[cs]e
unlicense      | unlicense
wtfpl          | wtfpl
beerware       | beerware
json           | json licen[cs]e
cc0            | cc0
ms-pl          | microsoft public licen[cs]e
ms-rl          | microsoft reciprocal licen[cs]e
ogl            | open government licen[cs]e
business       | business source licen[cs]e
sspl           | server side public licen[cs]e
elastic        | elastic licen[cs]e
commons-clause | commons clause
openrail       | openrail
llama          | llama(?: \\d)* community licen[cs]e
"""

#: Terms that say something about rights without naming a license.
HINTS = """
public-domain  | public domain
reserved       | all rights reserved
proprietary    | proprietary and confidential
copyright      | copyright (?:c |by )?(?:19|20)\\d\\d
copyright      | copyright(?: ©)? ©? ?(?:19|20)\\d\\d
"""

CC_TERMS = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative|ativ)?(?:e|es|s)?(?: works)?"}
CC_KINDS = ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _rules(lines: str, weight: float) -> list[Rule]:
    """One rule for each line; a choice of first words stands for one rule for each of them."""
    out = []
    for line in filter(None, lines.splitlines()):
        label, pattern = re.split(r"\s+\|\s+", line, maxsplit=1)
        head = re.match(r"\(\?:([a-z|]+)\)|[a-z0-9]+", pattern)
        out += [Rule(word, word + pattern[head.end() :], label, weight) for word in (head[1] or head[0]).split("|")]
    return out


def _version(version: str) -> str:
    """A version as words: its last part can be left out if it is 0."""
    major, minor = version.split(".")
    return f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"


def _families() -> tuple[list[Rule], list[Rule]]:
    """Rules for names with a version, and for names alone."""
    versioned, alone = [], []
    for line in filter(None, FAMILIES.splitlines()):
        label, names, versions = (x.strip() for x in line.split("|"))
        for name in names.split("; "):
            keyword = name.split(" ")[0]
            for version in reversed(versions.split()):
                number = f"{name}(?: version| v)? v?{_version(version)}"
                versioned.append(Rule(keyword, f"{number}(?: of the licen[cs]e)? or(?: at your option)?(?: any)? later(?: version)?", f"{label}-{version}-or-later", 0.95))
                versioned.append(Rule(keyword, number, f"{label}-{version}", 0.9))
                if name == label:
                    glued = [f"{label}{v}{version[0]}" for v in ("v", "")]
                    versioned += [Rule(word, word, f"{label}-{version}", 0.9) for word in glued if version.endswith(".0")]
            if name != "apache":
                alone.append(Rule(keyword, name, label, 0.6))
    return versioned, alone


def _creative_commons() -> tuple[list[Rule], list[Rule]]:
    versioned, alone = [], []
    for kind in CC_KINDS:
        short = kind.replace("-", " ")
        names = [f"cc {short}", "creative commons " + " ".join(CC_TERMS[x] for x in kind.split("-"))]
        for version in CC_VERSIONS:
            number = _version(version)
            versioned.append(Rule("creativecommons", f"creativecommons org licenses {short} {number}", f"cc-{kind}-{version}", 1.0))
            versioned += [Rule(name.split(" ")[0], f"{name}(?: licen[cs]e)?(?: version)? v?{number}", f"cc-{kind}-{version}", 0.9) for name in names]
        alone += [Rule(name.split(" ")[0], name, f"cc-{kind}", 0.6) for name in names]
    return versioned, alone


def license_rules() -> list[Rule]:
    """All rules, the most telling first."""
    versioned, alone = (a + b for a, b in zip(_families(), _creative_commons()))
    return [*_rules(TEXTS, 1.0), *_rules(ADDRESSES, 1.0), *versioned, *_rules(NAMES, 0.7), *alone, *_rules(HINTS, 0.3)]
