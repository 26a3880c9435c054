"""Signatures of licences, as patterns over words in lower case joined by single spaces.

Earlier rules have priority.  A pattern begins with plain letters: these are the keyword
without which it isn't tried.
"""

from __future__ import annotations

# Sentences that only one licence text or notice contains.
SENTENCES = """
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose
icu: permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
bsd-4-clause: advertising materials mentioning features or use of this software must display the following
bsd-3-clause: neither the name of .{1,60} nor the names of its contributors may be used
bsd-2-clause: redistribution and use in source and binary forms with or without modification are permitted
boost-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software
zlib: provided as is without any express or implied warranty in no event will the authors
unlicense: unencumbered software released into the public domain
apache-2.0: licensed under the apache license version 2 0 the license you may not use this file
gpl-3.0-or-later: gnu general public license as published by the free software foundation either version 3 of the license or
gpl-2.0-or-later: gnu general public license as published by the free software foundation either version 2 of the license or
lgpl-3.0-or-later: gnu lesser general public license as published by the free software foundation either version 3 of the license or
lgpl-2.1-or-later: gnu lesser general public license as published by the free software foundation either version 2 1 of the license or
agpl-3.0-or-later: gnu affero general public license as published by the free software foundation either version 3 of the license or
mpl-2.0: source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1: contents of this file are subject to the mozilla public license version 1 1
cddl-1.0: contents of this file are subject to the terms of the common development and distribution license
epl-2.0: accompanying materials are made available under the terms of the eclipse public license (?:v|version )?2 0
epl-1.0: accompanying materials are made available under the terms of the eclipse public license (?:v|version )?1 0
beerware: retain this notice you can do whatever you want with this stuff
json: shall be used for good not evil
proprietary: rights reserved (?:no part of this|unauthorized (?:copying|reproduction|use))
proprietary: unauthorized (?:copying|reproduction|distribution) of this (?:file|software|document|work)
"""

# Names of licences, those with a version before those without.
NAMES = """
apache-2.0: apache (?:software )?license (?:(?:v|version) ?)?2(?: 0)?
apache-1.1: apache (?:software )?license (?:(?:v|version) ?)?1 1
apache-1.0: apache (?:software )?license (?:(?:v|version) ?)?1 0
apache-2.0: apache 2 0
apache-2.0: apache2
apache-2.0: asl 2 0
apache: apache (?:software )?licen[cs]e
apache: apache licensed
mit-0: mit no attribution
mit-0: mit 0
mit: mit licen[cs]e
mit: mit licensed
mit: mit x11 licen[cs]e
x11: x11 licen[cs]e
mit: expat licen[cs]e
mit-cmu: cmu licen[cs]e
bsd-0-clause: bsd zero clause(?: licen[cs]e)?
bsd-0-clause: bsd 0 clause(?: licen[cs]e)?
bsd-0-clause: 0bsd
bsd-1-clause: bsd 1 clause(?: licen[cs]e)?
bsd-2-clause: bsd 2 clause(?: licen[cs]e)?
bsd-2-clause: simplified bsd(?: licen[cs]e)?
bsd-2-clause: freebsd licen[cs]e
bsd-3-clause-clear: bsd 3 clause clear(?: licen[cs]e)?
bsd-3-clause: bsd 3 clause(?: licen[cs]e)?
bsd-3-clause: new bsd licen[cs]e
bsd-3-clause: modified bsd licen[cs]e
bsd-3-clause: revised bsd licen[cs]e
bsd-4-clause: bsd 4 clause(?: licen[cs]e)?
bsd-4-clause: original bsd licen[cs]e
bsd: bsd (?:style )?licen[cs]e
bsd: bsd licensed
isc: isc licen[cs]e
mpl-2.0: mozilla public licen[cs]e (?:(?:v|version) ?)?2(?: 0)?
mpl-1.1: mozilla public licen[cs]e (?:(?:v|version) ?)?1 1
mpl-1.0: mozilla public licen[cs]e (?:(?:v|version) ?)?1 0
mpl-2.0: mpl (?:v )?2(?: 0)?
mpl-1.1: mpl (?:v )?1 1
mpl: mozilla public licen[cs]e
epl-2.0: eclipse public licen[cs]e (?:(?:v|version) ?)?2(?: 0)?
epl-1.0: eclipse public licen[cs]e (?:(?:v|version) ?)?1(?: 0)?
epl-2.0: epl (?:v )?2 0
epl-1.0: epl (?:v )?1 0
epl: eclipse public licen[cs]e
edl-1.0: eclipse distribution licen[cs]e
cddl-1.1: common development and distribution licen[cs]e (?:(?:v|version) ?)?1 1
cddl-1.0: common development and distribution licen[cs]e
cddl-1.1: cddl (?:v )?1 1
cddl-1.0: cddl (?:v )?1 0
cpl-1.0: common public licen[cs]e
ipl-1.0: ibm public licen[cs]e
artistic-2.0: artistic licen[cs]e (?:(?:v|version) ?)?2(?: 0)?
artistic-1.0: artistic licen[cs]e
perl: terms as perl itself
eupl-1.2: european union public licen[cs]e (?:(?:v|version) ?)?1 2
eupl-1.1: european union public licen[cs]e (?:(?:v|version) ?)?1 1
eupl: european union public licen[cs]e
eupl-1.2: eupl (?:v )?1 2
eupl-1.1: eupl (?:v )?1 1
osl-3.0: open software licen[cs]e (?:(?:v|version) ?)?3(?: 0)?
osl: open software licen[cs]e
afl-3.0: academic free licen[cs]e (?:(?:v|version) ?)?3(?: 0)?
afl: academic free licen[cs]e
ecl-2.0: educational community licen[cs]e
ms-pl: microsoft public licen[cs]e
ms-rl: microsoft reciprocal licen[cs]e
boost-1.0: boost software licen[cs]e
boost-1.0: bsl 1 0
zlib: zlib(?: libpng)? licen[cs]e
libpng: libpng licen[cs]e
openssl: openssl licen[cs]e
ssleay: ssleay licen[cs]e
curl: curl licen[cs]e
ncsa: ncsa (?:open source )?licen[cs]e
ncsa: university of illinois ncsa open source licen[cs]e
python-2.0: python software foundation licen[cs]e
python-2.0: psf licen[cs]e
php-3.01: php licen[cs]e (?:(?:v|version) ?)?3 01
php: php licen[cs]e
ruby: ruby licen[cs]e
postgresql: postgresql licen[cs]e
w3c: w3c software(?: and document)?(?: notice and)? licen[cs]e
w3c: w3c licen[cs]e
unicode: unicode licen[cs]e
ofl-1.1: sil open font licen[cs]e
ofl-1.1: open font licen[cs]e
ofl-1.1: ofl 1 1
ubuntu-font-1.0: ubuntu font licen[cs]e
bitstream-vera: bitstream vera fonts copyright
unlicense: unlicense
wtfpl: wtfpl
beerware: beerware licen[cs]e
beerware: beer ware licen[cs]e
blueoak-1.0.0: blue oak model licen[cs]e
mulan-psl-2.0: mulan permissive software licen[cs]e
upl-1.0: universal permissive licen[cs]e
qpl-1.0: q public licen[cs]e
sleepycat: sleepycat licen[cs]e
vim: vim licen[cs]e
latex-1.3c: latex project public licen[cs]e
cecill-2.1: cecill (?:v )?2 1
cecill-b: cecill b
cecill-c: cecill c
cecill: cecill licen[cs]e
etalab-2.0: licence ouverte
ogl-uk-3.0: open government licen[cs]e (?:(?:v|version) ?)?3(?: 0)?
ogl: open government licen[cs]e
odbl-1.0: open database licen[cs]e
odbl-1.0: odbl
odc-by-1.0: open data commons attribution licen[cs]e
odc-by-1.0: odc by
pddl-1.0: public domain dedication and licen[cs]e
cdla-permissive-2.0: community data licen[cs]e agreement permissive (?:(?:v|version) ?)?2 0
cdla-permissive-1.0: community data licen[cs]e agreement permissive
cdla-sharing-1.0: community data licen[cs]e agreement sharing
free-art-1.3: free art licen[cs]e
cern-ohl-s-2.0: cern ohl s
cern-ohl-w-2.0: cern ohl w
cern-ohl-p-2.0: cern ohl p
cern-ohl: cern open hardware licen[cs]e
solderpad-2.1: solderpad hardware licen[cs]e
sspl-1.0: server side public licen[cs]e
sspl-1.0: sspl
busl-1.1: business source licen[cs]e
elastic-2.0: elastic licen[cs]e (?:(?:v|version) ?)?2(?: 0)?
elastic: elastic licen[cs]e
commons-clause: commons clause
polyform-noncommercial-1.0.0: polyform noncommercial licen[cs]e
polyform-small-business-1.0.0: polyform small business licen[cs]e
hippocratic-2.1: hippocratic licen[cs]e
openrail: openrail licen[cs]e
openrail: responsible ai licen[cs]e
llama: llama (?:[23] )?community licen[cs]e
gemma: gemma terms of use
cc0-1.0: cc0
cc0-1.0: creative commons zero
cc0-1.0: creative commons cc0
cc-pdm-1.0: public domain mark
public-domain: released (?:in)?to the public domain
public-domain: dedicated to the public domain
public-domain: public domain
proprietary: end user licen[cs]e agreement
proprietary: proprietary licen[cs]e
proprietary: commercial licen[cs]e agreement
all-rights-reserved: rights reserved
"""

VERSION = "(?:(?:v|version) ?)?"
CREATIVE_COMMONS = {
    "by-nc-nd": "non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "by-nc-sa": "non ?commercial share ?alike",
    "by-nc": "non ?commercial",
    "by-nd": "no ?deriv(?:ative)?s?(?: works)?",
    "by-sa": "share ?alike",
    "by": "",
}
CREATIVE_COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")
GNU = {
    "agpl": ("affero general public", ("3.0", "1.0")),
    "lgpl": ("(?:lesser|library) general public", ("3.0", "2.1", "2.0")),
    "gfdl": ("free documentation", ("1.3", "1.2", "1.1")),
    "gpl": ("general public", ("3.0", "2.0", "1.0")),
}


def _listed(text: str) -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in text.strip().splitlines()]


def _number(version: str) -> str:
    """A version in words; a final zero may be left out."""
    first, second = version.split(".")
    return f"{first}(?: 0)?" if second == "0" else f"{first} {second}"


def creative_commons_rules() -> list[tuple[str, str]]:
    """Every combination of terms, by its short and its long name, with and without a version."""
    rules = []
    for terms, words in CREATIVE_COMMONS.items():
        names = [f"cc {terms.replace('-', ' ')}", f"creative commons attribution{words and ' ' + words}"]
        for version in CREATIVE_COMMONS_VERSIONS:
            rules.append((f"cc-{terms}-{version}", f"{names[0]} {_number(version)}"))
            rules.append((f"cc-{terms}-{version}", f"{names[1]} (?:licen[cs]e )?{VERSION}{_number(version)}"))
        rules += [(f"cc-{terms}", name) for name in names]
    return rules


def gnu_rules() -> list[tuple[str, str]]:
    """Every GNU licence by its long and short name, with and without a version or later ones."""
    rules = []
    for short, (long, versions) in GNU.items():
        names = [f"gnu {long} licen[cs]e", f"gnu {short}", short]
        for version in versions:
            for name in names:
                rules.append((f"{short}-{version}-or-later", f"{name} {VERSION}{_number(version)} or (?:any )?later"))
                rules.append((f"{short}-{version}", f"{name} {VERSION}{_number(version)}"))
            rules.append((f"{short}-{version}", f"{short}v{_number(version)}"))
        rules += [(short, name) for name in names[:2]]
        rules.append((short, f"{short} licen[cs]e"))
    return rules


RULES: list[tuple[str, str]] = [*_listed(SENTENCES), *gnu_rules(), *creative_commons_rules(), *_listed(NAMES)]
