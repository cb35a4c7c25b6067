"""Signature rules for licence statements.

Rules read a text as its words in lower case with one space between them, so that
``Apache-2.0`` and ``apache 2.0`` look the same. ``NAMES`` holds what people call each
licence and ``TEXTS`` sentences and addresses that give one away. Each name also serves in
two forms of notice: an SPDX identifier line and "licensed under ...".
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """``pattern`` is tried where the word ``anchor`` stands ``lead`` words after its start
    and ``gate`` occurs. Lower ``priority`` wins, then the earlier rule."""

    anchor: str
    lead: int
    gate: str
    pattern: str
    label: str
    priority: int
    base: bool = False


IDENTIFIER, NOTICE, NAME, HINT = range(1, 5)
# How much a finding of each priority says about the document's licence.
WEIGHTS = {IDENTIFIER: 1.0, NOTICE: 0.9, NAME: 0.7, HINT: 0.4}

# Phrases that are always reported, whatever other rules find around them, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Words that seldom occur outside licence statements. Other rules hang on their longest word.
TELLING = ["spdx", "licensed", "reserved", "license", "cc"]

# SPDX id, first word of the name, name.
NAMES = """
0BSD | zero | zero clause bsd( license)?
AFL-3.0 | academic | academic free license( version| v)? ?3( 0)?
AGPL-3.0 | affero | affero general public license(( version| v) ?3( 0)?)?
AGPL-3.0 | agpl | agpl ?(v ?)?3( 0)?
AGPL-3.0 | agplv3 | agplv3
Apache-1.1 | apache | apache( software)? license( version| v)? 1 1
Apache-2.0 | apache | apache( software)?( license)?( version| v)? 2( 0)?
Apache-2.0 | apache | apache license v2( 0)?
Apache-2.0 | apache2 | apache2( 0)?
APSL-2.0 | apple | apple public source license( 2( 0)?)?
Artistic-1.0 | artistic | artistic license 1( 0)?
Artistic-2.0 | artistic | artistic license 2( 0)?
BlueOak-1.0.0 | blue | blue oak model license( 1 0 0)?
BSD-1-Clause | bsd | bsd 1 clause( license)?
BSD-2-Clause | bsd | bsd 2 clause( license)?
BSD-2-Clause | simplified | simplified bsd( license)?
BSD-3-Clause | bsd | bsd 3 clause( license)?
BSD-3-Clause | modified | modified bsd( license)?
BSD-3-Clause | new | new bsd license
BSD-4-Clause | bsd | bsd 4 clause( license)?
BSL-1.0 | boost | boost software license( version)?( 1( 0)?)?
BUSL-1.1 | business | business source license( 1 1)?
CC0-1.0 | cc0 | cc0( 1 0)?( universal)?
CC-BY-2.0 | cc | cc by 2 0
CC-BY-3.0 | cc | cc by 3 0
CC-BY-4.0 | cc | cc by 4 0
CC-BY-4.0 | creative | creative commons attribution( 4 0)?( international)?( license)?
CC-BY-ND-4.0 | cc | cc by nd( 4 0)?
CC-BY-ND-4.0 | creative | creative commons attribution no ?derivatives( 4 0)?
CC-BY-SA-3.0 | cc | cc by sa 3 0
CC-BY-SA-4.0 | cc | cc by sa( 4 0)?
CC-BY-SA-4.0 | creative | creative commons attribution share ?alike( 4 0)?( international)?( license)?
CC-BY-NC-4.0 | cc | cc by nc( 4 0)?
CC-BY-NC-4.0 | creative | creative commons attribution non ?commercial( 4 0)?( international)?( license)?
CC-BY-NC-ND-4.0 | cc | cc by nc nd( 4 0)?
CC-BY-NC-ND-4.0 | creative | creative commons attribution non ?commercial no ?derivatives( 4 0)?
CC-BY-NC-SA-4.0 | cc | cc by nc sa( 4 0)?
CC-BY-NC-SA-4.0 | creative | creative commons attribution non ?commercial share ?alike( 4 0)?
CDDL-1.0 | common | common development and distribution license( version)?( 1( 0)?)?
CDDL-1.0 | cddl | cddl( 1 0)?
CECILL-2.1 | cecill | cecill( free software license)?( agreement)?( v?2 1)?
CPAL-1.0 | common | common public attribution license( 1( 0)?)?
CPL-1.0 | common | common public license( 1( 0)?)?
ECL-2.0 | educational | educational community license( version)?( 2( 0)?)?
EPL-1.0 | eclipse | eclipse public license( version| v)? 1( 0)?
EPL-2.0 | eclipse | eclipse public license( version| v)? 2( 0)?
EUPL-1.2 | european | european union public licen[cs]e( v?1 2)?
EUPL-1.2 | eupl | eupl( v?1 2)?
GFDL-1.3 | gnu | gnu free documentation license( version)?( 1 3)?
GPL-2.0 | gnu | gnu general public license( version| v)? ?2( 0)?
GPL-2.0 | gpl | gpl( version| v)? ?2( 0)?
GPL-2.0 | gplv2 | gplv2
GPL-3.0 | gnu | gnu general public license( version| v)? ?3( 0)?
GPL-3.0 | gpl | gpl( version| v)? ?3( 0)?
GPL-3.0 | gplv3 | gplv3
GPL | gnu | gnu( general public license| gpl)
ISC | isc | isc license
JSON | json | json license
LGPL-2.1 | gnu | gnu (lesser|library) general public license( version| v)? ?2( 1)?
LGPL-2.1 | lgpl | lgpl( version| v)? ?2 1
LGPL-3.0 | gnu | gnu lesser general public license( version| v)? ?3( 0)?
LGPL-3.0 | lgpl | lgpl( version| v)? ?3( 0)?
LGPL | gnu | gnu (lesser|library) general public license
LPPL-1.3c | latex | latex project public license( 1 3c?)?
MIT | mit | mit license
MIT | expat | expat license
MIT-0 | mit | mit no attribution
MPL-1.1 | mozilla | mozilla public license( version| v)? 1 1
MPL-2.0 | mozilla | mozilla public license( version| v)?( 2( 0)?)?
MPL-2.0 | mpl | mpl 2( 0)?
MS-PL | microsoft | microsoft public license
MS-RL | microsoft | microsoft reciprocal license
MulanPSL-2.0 | mulan | mulan permissive software license( v?2)?
NCSA | university | university of illinois ncsa open source license
ODbL-1.0 | open | open database license( v?1 0)?
ODC-By-1.0 | open | open data commons attribution license( v?1 0)?
OFL-1.1 | sil | sil open font license( version)?( 1 1)?
OSL-3.0 | open | open software license( v)?( 3( 0)?)?
PDDL-1.0 | open | open data commons public domain dedication
PHP-3.01 | php | php license( version)?( 3 0?1)?
PostgreSQL | postgresql | postgresql licen[cs]e
PSF-2.0 | python | python software foundation license( version 2)?
QPL-1.0 | q | q public license
RPL-1.5 | reciprocal | reciprocal public license( 1 5)?
SSPL-1.0 | server | server side public license( v?1( 0)?)?
UPL-1.0 | universal | universal permissive license( v?1 0)?
Unlicense | the | the unlicense
Vim | vim | vim license
W3C | w3c | w3c software( notice and)? license
WTFPL | wtfpl | wtfpl( version 2)?
X11 | x11 | x11 license
Zlib | zlib | zlib( libpng)? license
ZPL-2.1 | zope | zope public license( 2 1)?
"""

# Label, text. Labels in lower case are hints and no licences.
TEXTS = """
Apache-2.0 | apache org licenses license 2 0
CC0-1.0 | creativecommons org publicdomain zero 1 0
CC-BY-4.0 | creativecommons org licenses by 4 0
CC-BY-SA-4.0 | creativecommons org licenses by sa 4 0
CC-BY-NC-4.0 | creativecommons org licenses by nc 4 0
CC-BY-NC-ND-4.0 | creativecommons org licenses by nc nd 4 0
CC-BY-NC-SA-4.0 | creativecommons org licenses by nc sa 4 0
MPL-2.0 | mozilla org mpl 2 0
MIT | opensource org licenses? mit
BSD-3-Clause | opensource org licenses? bsd 3 clause
MIT | permission is hereby granted free of charge to any person
ISC | permission to use copy modify and or distribute this software for any purpose
BSD | redistribution and use in source and binary forms
Unlicense | free and unencumbered software
GPL | redistribute it and or modify it under the terms of the gnu
proprietary | proprietary and confidential
proprietary | confidential and proprietary
noncommercial | noncommercial use only
license | license agreement
license | licensed under the
public-domain | dedicated to the public domain
copyright | copyright( c)? (19|20)[0-9][0-9]
"""


def _rows(table: str) -> list[list[str]]:
    lines = table.strip().split("\n")
    return [[cell.strip() for cell in line.split("|", lines[0].count("|"))] for line in lines]


def rule(pattern: str, label: str, priority: int, gate: str = "", base: bool = False) -> Rule:
    """A rule that hangs on the most telling of the whole words its pattern begins with."""
    fixed = re.match("[a-z0-9 ]*", pattern).group()
    words = fixed.split()
    if pattern[len(fixed):len(fixed) + 1] not in ("", "(") and not fixed.endswith(" "):
        words.pop()                                     # its end can vary
    anchor = next((w for w in TELLING if w in words), max(words, key=len))
    return Rule(anchor, words.index(anchor), gate or anchor, pattern, label.lower(), priority, base)


def rules() -> list[Rule]:
    """All rules in their order: identifiers, notices, texts, names, and base phrases last."""
    names = _rows(NAMES)
    ids = {spdx: " ".join(re.findall("[a-z0-9]+", spdx.lower())) for spdx, *_ in names}
    notice = "licensed under (the )?(terms of (the )?)?"
    return [*(rule(f"spdx license identifier {words}( only| or later)?", spdx, IDENTIFIER, words.split()[0])
              for spdx, words in ids.items()),
            *(rule(notice + name, spdx, NOTICE, first) for spdx, first, name in names),
            *(rule(text, label, NOTICE if label[0].isupper() else HINT) for label, text in _rows(TEXTS)),
            *(rule(name, spdx, NAME, first) for spdx, first, name in names),
            *(rule(phrase, label, HINT, base=True) for phrase, label in BASE.items())]
