"""Signature rules for well-known licences, matched against lower-case tokens joined by single spaces.

Tokenisation strips punctuation, so "GPL-2.0+" becomes "gpl 2 0". Each pattern starts with a literal
word, which is its keyword. Labels follow SPDX identifiers where one exists.
"""

import re
from typing import NamedTuple

# Priorities, lowest first: licence family name, full or abbreviated name, versioned name, licence text excerpt.
FAMILY, NAME, VERSIONED, WORDING = 5, 7, 9, 10
MAX_PRIORITY = WORDING

_CHARACTER = r"\\(?:x..|.)|\[(?:\\.|[^]])+\]|[. ]"


class Rule(NamedTuple):
    label: str
    priority: int
    pattern: str

    @property
    def keyword(self) -> str:
        return self.pattern.partition(" ")[0]

    @property
    def max_words(self) -> int:
        """Return the maximum number of words the pattern can match. Raise ``ValueError`` if it is unbounded."""

        def collapse_group(group: re.Match) -> str:
            spaces = max(branch.count(" ") for branch in group[1].split("|"))
            quantifier = group[2] or "1"
            if spaces and not quantifier.rstrip("}")[-1].isdigit():
                raise ValueError(
                    f"the rule {self.pattern!r} can match any number of words"
                )
            return " " * (spaces and spaces * int(re.findall(r"\d+", quantifier)[-1]))

        # Replace each atom that can match a space with "( )", then collapse the groups from the inside out.
        simplified = re.sub(
            _CHARACTER,
            lambda atom: "( )" if re.match(atom[0], " ") else "()",
            f"({self.pattern})",
        )
        while (
            collapsed := re.sub(
                r"\(([^()]*)\)([*+]|\{[\d,]+\})?", collapse_group, simplified
            )
        ) != simplified:
            simplified = collapsed
        return simplified.count(" ") + 1


# The three licence families that every scan reports, even when a more specific rule also matches.
BASE_RULES = (
    Rule("mit", FAMILY, "mit license"),
    Rule("apache", FAMILY, "apache license"),
    Rule("gpl", FAMILY, "general public license"),
)

# Shorthands expanded in the patterns below.
_SHORTHANDS = {
    "LICENSE": "licen[sc]e",
    "VER": "(?:version |ver |v ?)?",
    "PUBLISHED": "(?:as published by the free software foundation (?:either )?)?",
    "CC": "(?:licen[sc]e |public licen[sc]e )?",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
}

_NAMES = """
mit             mit (?:licence|licensed|style LICENSE|x11 LICENSE)
mit             expat LICENSE
mit-0           mit no attribution
x11             x11 LICENSE
isc             isc LICENSE
apache          apache (?:licence|licensed|software LICENSE)
gpl             general public licence
gpl             gnu gpl
gpl             gpl licen[sc]ed?
lgpl            lesser general public LICENSE
lgpl            library general public LICENSE
lgpl            gnu (?:lgpl|lesser gpl)
agpl            affero (?:general public LICENSE|gpl)
agpl            gnu agpl
gfdl            gnu (?:free documentation LICENSE|fdl)
bsd             bsd (?:style |like )?licen[sc]ed?
bsd-2-clause    simplified bsd(?: LICENSE)?
bsd-2-clause    freebsd LICENSE
bsd-3-clause    revised bsd(?: LICENSE)?
bsd-3-clause    modified bsd(?: LICENSE)?
bsd-4-clause    original bsd LICENSE
0bsd            0bsd
0bsd            bsd zero clause(?: LICENSE)?
mpl             mozilla public LICENSE
npl             netscape public LICENSE
epl             eclipse public LICENSE
edl-1.0         eclipse distribution LICENSE
cpl-1.0         common public LICENSE
cpal-1.0        common public attribution LICENSE
cddl            common development and distribution LICENSE
ipl-1.0         ibm public LICENSE
eupl            european union public LICENSE
artistic        artistic LICENSE
artistic        clarified artistic LICENSE
bsl-1.0         boost software LICENSE
zlib            zlib (?:libpng )?LICENSE
libpng          libpng LICENSE
unlicense       unlicense org
wtfpl           wtfpl
beerware        beer ware LICENSE
beerware        beerware
postgresql      postgresql LICENSE
psf-2.0         python software foundation LICENSE
php             php LICENSE
ruby            ruby LICENSE
vim             vim LICENSE
openssl         openssl LICENSE
oldap           openldap public LICENSE
curl            curl LICENSE
ncsa            ncsa open source LICENSE
afl             academic free LICENSE
osl             open software LICENSE
ecl             educational community LICENSE
ms-pl           microsoft public LICENSE
ms-rl           microsoft reciprocal LICENSE
apsl            apple public source LICENSE
spl-1.0         sun public LICENSE
sissl           sun industry standards source LICENSE
upl-1.0         universal permissive LICENSE
zpl             zope public LICENSE
lppl            latex project public LICENSE
ofl             sil open font LICENSE
ufl-1.0         ubuntu font LICENSE
ftl             freetype (?:project )?LICENSE
qpl-1.0         q public LICENSE
rpl             reciprocal public LICENSE
nasa-1.3        nasa open source agreement
sleepycat       sleepycat LICENSE
cecill          cecill (?:free software )?LICENSE
mulanpsl        mulan (?:permissive software LICENSE|psl)
blueoak-1.0.0   blue oak model LICENSE
w3c             w3c (?:software|document)(?: and document)?(?: notice and)? LICENSE
unicode         unicode (?:inc )?LICENSE(?: agreement)?
json            json LICENSE
sspl-1.0        server side public LICENSE
busl-1.1        business source LICENSE
elastic-2.0     elastic LICENSE
fsl             functional source LICENSE
polyform        polyform (?:noncommercial|small business|shield|strict|perimeter|free trial) LICENSE
commons-clause  commons clause
hippocratic     hippocratic LICENSE
openrail        creativeml open ?rail(?: m)?
openrail        responsible ai LICENSE
odbl-1.0        open database LICENSE
odbl-1.0        odbl
odc-by-1.0      open data commons attribution LICENSE
pddl-1.0        public domain dedication and LICENSE
cdla            community data LICENSE agreement
ogl-uk          open government LICENSE
opl-1.0         open publication LICENSE
lal             free art LICENSE
cern-ohl        cern (?:open hardware LICENSE|ohl)
cc0-1.0         cc0
cc0-1.0         creative commons (?:zero|cc0)
cc              creative commons LICENSE
cc-by           cc by
cc-by-sa        cc by sa
cc-by-nd        cc by nd
cc-by-nc        cc by nc
cc-by-nc-sa     cc by nc sa
cc-by-nc-nd     cc by nc nd
cc-by           creative commons attribution
cc-by-sa        creative commons attribution SHAREALIKE
cc-by-nd        creative commons attribution NODERIVATIVES
cc-by-nc        creative commons attribution NONCOMMERCIAL
cc-by-nc-sa     creative commons attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc-nd     creative commons attribution NONCOMMERCIAL NODERIVATIVES
public-domain   released (?:in)?to the public domain
public-domain   dedicated to the public domain
public-domain   placed in(?:to)? the public domain
proprietary     rights reserved
proprietary     proprietary and confidential
proprietary     confidential and proprietary
proprietary     rechte vorbehalten
proprietary     droits réservés
proprietary     derechos reservados
eula            end user LICENSE agreement
"""

_VERSIONED = """
apache-1.1      apache (?:software )?(?:LICENSE )?VER1 1
apache-2.0      apache (?:software )?(?:LICENSE VER2(?: 0)?|VER2 0|2 LICENSE)
apache-2.0      apache org licenses license 2 0
mit             opensource org licenses? mit
mit             spdx license identifier mit(?! 0)
mit-0           spdx license identifier mit 0
isc             spdx license identifier isc
zlib            spdx license identifier zlib
unlicense       spdx license identifier unlicense
bsl-1.0         spdx license identifier bsl 1 0
gpl-1.0         general public LICENSE PUBLISHEDVER1
gpl-2.0         general public LICENSE PUBLISHEDVER2(?: 0)?
gpl-3.0         general public LICENSE PUBLISHEDVER3(?: 0)?
gpl-2.0         gpl VER2(?: 0)?
gpl-3.0         gpl VER3(?: 0)?
gpl-2.0         gplv2
gpl-3.0         gplv3
lgpl-2.0        library general public LICENSE PUBLISHEDVER2(?: 0)?
lgpl-2.1        lesser general public LICENSE PUBLISHEDVER2(?: 1)?
lgpl-3.0        lesser general public LICENSE PUBLISHEDVER3(?: 0)?
lgpl-2.0        lgpl VER2 0
lgpl-2.1        lgpl VER2 1
lgpl-3.0        lgpl VER3(?: 0)?
lgpl-2.1        lgplv2 1
lgpl-3.0        lgplv3
agpl-1.0        affero general public LICENSE VER1
agpl-3.0        affero general public LICENSE PUBLISHEDVER3(?: 0)?
agpl-3.0        agpl VER3(?: 0)?
agpl-3.0        agplv3
gfdl-1.2        gnu free documentation LICENSE VER1 2
gfdl-1.3        gnu free documentation LICENSE VER1 3
gfdl-1.3        gfdl VER1 3
bsd-2-clause    bsd (?:2|two) clause
bsd-3-clause    bsd (?:3|three) clause
bsd-4-clause    bsd (?:4|four) clause
bsd-2-clause    2 clause bsd(?: LICENSE)?
bsd-3-clause    3 clause bsd(?: LICENSE)?
mpl-1.1         mozilla public LICENSE VER1 1
mpl-2.0         mozilla public LICENSE VER2(?: 0)?
mpl-1.1         mpl VER1 1
mpl-2.0         mpl VER2 0
epl-1.0         eclipse public LICENSE VER1 0
epl-2.0         eclipse public LICENSE VER2 0
epl-1.0         epl VER1 0
epl-2.0         epl VER2 0
cddl-1.0        cddl VER1 0
cddl-1.1        cddl VER1 1
eupl-1.1        eupl VER1 1
eupl-1.2        eupl VER1 2
artistic-1.0    artistic (?:LICENSE )?VER1 0
artistic-2.0    artistic (?:LICENSE )?VER2 0
afl-3.0         academic free LICENSE VER3 0
osl-3.0         open software LICENSE VER3 0
ecl-2.0         educational community LICENSE VER2 0
ofl-1.1         sil open font LICENSE VER1 1
lppl-1.3c       lppl VER1 3c
php-3.01        php LICENSE VER3 01
zpl-2.1         zope public LICENSE VER2 1
cecill-2.1      cecill VER2 1
cecill-b        cecill b
cecill-c        cecill c
cc0-1.0         creativecommons org publicdomain zero 1 0
cc-pdm-1.0      creativecommons org publicdomain mark 1 0
cc-by           creativecommons org licenses by [1-4] [05]
cc-by-sa        creativecommons org licenses by sa [1-4] [05]
cc-by-nd        creativecommons org licenses by nd [1-4] [05]
cc-by-nc        creativecommons org licenses by nc [1-4] [05]
cc-by-nc-sa     creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd     creativecommons org licenses by nc nd [1-4] [05]
cc-by-3.0       cc by 3 0
cc-by-4.0       cc by 4 0
cc-by-sa-3.0    cc by sa 3 0
cc-by-sa-4.0    cc by sa 4 0
cc-by-nd-4.0    cc by nd 4 0
cc-by-nc-3.0    cc by nc 3 0
cc-by-nc-4.0    cc by nc 4 0
cc-by-nc-sa-4.0 cc by nc sa 4 0
cc-by-nc-nd-4.0 cc by nc nd 4 0
cc-by-3.0       creative commons attribution CC3 0
cc-by-4.0       creative commons attribution CC4 0
cc-by-sa-3.0    creative commons attribution SHAREALIKE CC3 0
cc-by-sa-4.0    creative commons attribution SHAREALIKE CC4 0
cc-by-nc-4.0    creative commons attribution NONCOMMERCIAL CC4 0
"""

_WORDINGS = """
mit             permission is hereby granted free of charge to any person obtaining a copy of this software
isc             permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee
hpnd            permission to use copy modify and distribute this software and its documentation for any purpose
bsd             redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause    endorse or promote products derived from this software without specific prior written permission
bsd-4-clause    advertising materials mentioning features or use of this software must display
apache-2.0      unless required by applicable law or agreed to in writing software distributed under the license
apache-2.0      licensed to the apache software foundation asf under one or more contributor license agreements
mpl-2.0         subject to the terms of the mozilla public license v 2 0
bsl-1.0         permission is hereby granted free of charge to any person or organization obtaining a copy
zlib            altered source versions must be plainly marked as such
unlicense       unencumbered software released into the public domain
wtfpl           everyone is permitted to copy and distribute verbatim or modified copies of this license document
beerware        buy me a beer in return
json            software shall be used for good not evil
fsfap           copying and distribution of this file with or without modification are permitted in any medium
cc0-1.0         waived all copyright and related or neighbou?ring rights
ofl             font software may be bundled redistributed and or sold with any software
classpath       linking this library statically or dynamically with other modules is making a combined work
proprietary     unauthorized (?:copying|reproduction|distribution)(?: [^ ]+){0,8}? (?:strictly )?prohibited
proprietary     unauthorised (?:copying|reproduction|distribution)(?: [^ ]+){0,8}? (?:strictly )?prohibited
"""


def _parse_rules(table: str, priority: int) -> list[Rule]:
    shorthand_regex = re.compile("|".join(_SHORTHANDS))
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [
        Rule(
            label,
            priority,
            shorthand_regex.sub(lambda match: _SHORTHANDS[match[0]], pattern),
        )
        for label, pattern in rows
    ]


RULES = (
    *BASE_RULES,
    *_parse_rules(_WORDINGS, WORDING),
    *_parse_rules(_VERSIONED, VERSIONED),
    *_parse_rules(_NAMES, NAME),
)
