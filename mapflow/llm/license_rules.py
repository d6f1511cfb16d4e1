"""License detection rules, in priority order.

Each pattern is a regular expression over lowercase words joined by single spaces, so ``2.0`` is written ``2 0``.
One word is marked with ``@`` as the keyword, and the rule is evaluated only where that keyword occurs. It must
be a literal word or an alternation of literal words, such as ``@(license|licence)``. Labels are lowercase SPDX
identifiers where available.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Context window around a keyword, in words. A match must fit within it.
WORDS_BEFORE = 10
WORDS_AFTER = 24

# Confidence score for each type of match.
WORDING = 1.0
VERSIONED = 0.9
NAMED = 0.7
HINTED = 0.4


class Signature(NamedTuple):
    label: str
    pattern: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        match = re.fullmatch(
            r"[^@]*@(?:(\w+)|\(([\w|]+)\))(?:\(*+ [^@]*)?", self.pattern
        )
        if not match:
            raise ValueError(f"{self.pattern!r} must mark one whole word with an @")
        return (match[1] or match[2]).split("|")

    @property
    def regex(self) -> str:
        return f"(?<= )(?:{self.pattern})(?= )"


def parse_signatures(confidence: float, table: str) -> list[Signature]:
    """Parse one rule per line of ``table``, each a label followed by a pattern.

    ``LICENSE`` expands to match both spellings, and ``V`` to an optional "version", "ver" or "v" prefix.
    """
    lines = (line.split(maxsplit=1) for line in table.splitlines() if line.strip())
    return [
        Signature(
            label,
            pattern.replace("LICENSE", "licen[sc]e").replace(
                "V", "(version |ver |v ?)?"
            ),
            confidence,
        )
        for label, pattern in lines
    ]


BASE_RULES = (
    Signature("mit", "@mit license", NAMED),
    Signature("apache", "@apache license", NAMED),
    Signature("gpl", "@general public license", NAMED),
)

# Phrases from the full texts and standard notices of public licenses.
_LICENSE_TEXT_PATTERNS = r"""
mit            permission is @hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0        permission is @hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1        permission is @hereby granted free of charge to any person obtaining a copy of the font software
unicode        permission is @hereby granted free of charge to any person obtaining a copy of (the unicode )?data files
mit            shall be included in all copies or @substantial portions of the software
isc            for any purpose with or without @fee is hereby granted provided that the above copyright notice
0bsd           for any purpose with or without @fee is hereby granted the software is provided as is
postgresql     for any purpose without @fee and without a written agreement is hereby granted
hpnd           documentation for any purpose and without @fee is hereby granted
bsd-4-clause   all @advertising materials mentioning features or use of this software must display
bsd-3-clause   may be used to @endorse or promote products derived from this software
bsd            @redistribution and use in source and binary forms with or without modification are permitted
bsd            @redistributions of source code must retain the above copyright notice
bsd            @redistributions in binary form must reproduce the above copyright notice
apache-2.0     you may not use this file except in @compliance with the LICENSE you may obtain a copy
apache-2.0     licensed to the @apache software foundation asf under one or more contributor LICENSE agreements
apache-2.0     terms and conditions for use @reproduction and distribution
agpl           you can @redistribute it and or modify it under the terms of the gnu affero
lgpl           you can @redistribute it and or modify it under the terms of the gnu (lesser|library)
gpl-3.0        is a free @copyleft LICENSE for software and other kinds of works the licenses
agpl-3.0       specifically designed to ensure @cooperation with the community in the case of network server software
gfdl           with no @invariant sections no front cover texts and no back cover texts
mpl-2.0        if a copy of the @mpl was not distributed with this file
mpl-2.0        this source code form is @incompatible with secondary licenses
epl            the @accompanying program is provided under the terms of this eclipse
zlib           the origin of this software must not be @misrepresented
zlib           altered source versions must be @plainly marked as such
unlicense      this is free and @unencumbered software released into the public domain
cc0-1.0        has @waived all copyright and related or neighbou?ring rights
beerware       you can buy me a @beer in return
json           the software shall be used for good not @evil
blessing       in place of a legal notice here is a @blessing
fsfap          are permitted in any medium without @royalty provided the copyright notice and this notice are preserved
fsful          gives @unlimited permission to copy (and or )?distribute
artistic       maintains some @semblance of artistic control over the development of the package
ncsa           to @deal with the software without restriction
fair           usage of the works is permitted provided that this @instrument is retained with the works
commons-clause the LICENSE does not grant to you the right to @sell the software
elastic-2.0    you may not provide the software to third parties as a @hosted or managed service
"""

# Versioned license names, short identifiers and license URLs.
_VERSION_PATTERNS = r"""
apache-2.0      @apache( software)?( LICENSE)? V2( 0)?
apache-2.0      @apache org licenses license 2 0
apache-2.0      @(apache2|apachev2|asl2)
apache-1.1      @apache( software)?( LICENSE)? V1 1
apache-1.0      @apache( software)?( LICENSE)? V1 0
mit-0           @mit no attribution( LICENSE)?
mit-0           (LICENSE|identifier) @mit 0
mit             spdx LICENSE identifier @mit
mit             opensource org licenses? @mit
isc             spdx LICENSE identifier @isc
0bsd            @0bsd
0bsd            zero clause @bsd
0bsd            @bsd zero clause
bsd-2-clause    @bsd (2|two) clause( LICENSE)?
bsd-2-clause    ((2|two) clause|simplified) @bsd( LICENSE)?
bsd-2-clause    @freebsd LICENSE
bsd-3-clause    @bsd (3|three) clause( LICENSE)?
bsd-3-clause    ((3|three) clause|new|modified|revised) @bsd( LICENSE)?
bsd-4-clause    @bsd (4|four) clause( LICENSE)?
bsd-4-clause    ((4|four) clause|original) @bsd( LICENSE)?
mpl-2.0         @mozilla public LICENSE( mpl)? V2( 0)?
mpl-1.1         @mozilla public LICENSE( mpl)? V1 1
mpl-1.0         @mozilla public LICENSE( mpl)? V1 0
mpl-2.0         @mpl V2( 0)?
mpl-2.0         @(mpl2|mplv2)
mpl-1.1         @mpl V1 1
epl-2.0         @eclipse public LICENSE( epl)? V2( 0)?
epl-1.0         @eclipse public LICENSE( epl)? V1( 0)?
epl-2.0         @epl V2 0
epl-1.0         @epl V1 0
cddl-1.1        common development and @distribution LICENSE( cddl)? V1 1
cddl-1.0        common development and @distribution LICENSE( cddl)? V1( 0)?
cddl-1.1        @cddl V1 1
cddl-1.0        @cddl V1( 0)?
cpl-1.0         @common public LICENSE V1( 0)?
eupl-1.2        european @union public LICENSE( eupl)? V1 2
eupl-1.1        european @union public LICENSE( eupl)? V1 1
eupl-1.2        @eupl V1 2
eupl-1.1        @eupl V1 1
artistic-2.0    @artistic( LICENSE)? V2 0
artistic-1.0    @artistic( LICENSE)? V1 0
bsl-1.0         @boost software LICENSE V1( 0)?
bsl-1.0         @boost org license 1 0
bsl-1.0         @bsl 1 0
busl-1.1        @business source LICENSE V1 1
busl-1.1        @(busl|bsl) 1 1
afl-3.0         @academic free LICENSE( afl)? V3( 0)?
afl-2.1         @academic free LICENSE( afl)? V2 1
afl-3.0         @afl 3 0
osl-3.0         open @software LICENSE( osl)? V3( 0)?
osl-3.0         @osl 3 0
ecl-2.0         @educational community LICENSE V2( 0)?
ofl-1.1         (sil )?open @font LICENSE( ofl)? V1 1
ofl-1.1         @ofl V1 1
lppl-1.3        @latex project public LICENSE( either)? V1 3[abc]?
lppl-1.3        @lppl V1 3[abc]?
psf-2.0         @python software foundation LICENSE V2( 0)?
php-3.01        @php LICENSE V3 01
zpl-2.1         @zope public LICENSE( zpl)? V2 1
apsl-2.0        @apple public source LICENSE V2( 0)?
upl-1.0         universal @permissive LICENSE( upl)? V1( 0)?
sspl-1.0        @server side public LICENSE( sspl)? V1( 0)?
elastic-2.0     @elastic LICENSE V2( 0)?
blueoak-1.0.0   blue @oak model LICENSE V1 0 0
mulanpsl-2.0    @mulan (permissive software LICENSE|psl) V2
cecill-2.1      @cecill( LICENSE)? V2 1
cecill-b        @cecill b
cecill-c        @cecill c
cern-ohl-2.0    @cern (open hardware LICENSE|ohl( [psw])?) V2( 0)?
cc0-1.0         (creative commons )?@cc0 V1 0( universal)?
cc0-1.0         @creativecommons org publicdomain zero 1 0
cc-pdm-1.0      @creativecommons org publicdomain mark 1 0
cc-pdm-1.0      public @domain mark V1 0
odbl-1.0        open @database LICENSE( odbl)? V1( 0)?
odbl-1.0        @odbl V1( 0)?
odc-by-1.0      @odc by V1( 0)?
pddl-1.0        @pddl V1( 0)?
ogl-uk-3.0      open @government LICENSE V3( 0)?
ogl-uk-2.0      open @government LICENSE V2( 0)?
etalab-2.0      licence @ouverte( open licence)?( etalab)? V2 0
dl-de-by-2.0    @datenlizenz deutschland namensnennung V2 0
dl-de-zero-2.0  @datenlizenz deutschland zero V2 0
cdla-permissive (community data LICENSE agreement|cdla) @permissive
cdla-sharing    (community data LICENSE agreement|cdla) @sharing
"""

# Unversioned license names.
_NAME_PATTERNS = r"""
agpl           (gnu )?@affero (general public LICENSE|gpl)
lgpl           (gnu )?(lesser|library) @general public LICENSE
gpl            (gnu )?@general public LICENSE
gfdl           (gnu )?free @documentation LICENSE
agpl           @agpl
lgpl           @lgpl
gfdl           @gfdl
gpl            (gnu|under( the)?) @gpl
gpl            @gpl licen[sc]ed?
gpl            licence publique @générale( gnu)?
gpl            licencia @pública general( de)? gnu
gpl            allgemeine öffentliche @gnu lizenz
mit            @mit( x11| style)? licen[sc]ed?
mit            (licen[sc]ed|released|distributed|available) under( the)? @mit
mit            (licence|licencia|licenza|licença) @mit
mit            (der|unter) @mit lizenz
mit            @expat LICENSE
x11            @x11 LICENSE
apache         @apache( software)? (licen[sc]ed?|lizenz)
apache         (licence|licencia|licenza|licença) @apache
bsd            @bsd( style| like)? (licen[sc]ed?|lizenz)
isc            @isc licen[sc]ed?
mpl            @mozilla public LICENSE
npl            @netscape public LICENSE
epl            @eclipse public LICENSE
edl            @eclipse distribution LICENSE
cddl           common development and @distribution LICENSE
cpl            @common public LICENSE
cpal           @common public attribution LICENSE
ipl            @ibm public LICENSE
eupl           european @union public LICENSE
eupl           @eupl
artistic       @artistic LICENSE (or|and) the (gnu )?gpl
artistic       (perl|under the|terms of the) @artistic LICENSE
artistic       under the same terms as @perl( 5)? itself
bsl-1.0        @boost software LICENSE
busl           @business source LICENSE
afl            @academic free LICENSE
osl            open @software LICENSE
ecl            @educational community LICENSE
ofl            (sil )?open @font LICENSE
ufl            @ubuntu font LICENSE
lppl           @latex project public LICENSE
psf            @python software foundation LICENSE
psf            @psf LICENSE
php            @php LICENSE
ruby           @ruby LICENSE
vim            @vim LICENSE
zlib           @zlib( libpng)? LICENSE
libpng         @libpng LICENSE
openssl        @openssl LICENSE
openldap       @openldap public LICENSE
postgresql     @postgresql LICENSE
curl           @curl LICENSE
icu            @icu LICENSE
unicode        @unicode( inc)? LICENSE
w3c            @w3c (software|document)( and document| notice and)? LICENSE
ncsa           (university of illinois )?@ncsa( open source)? LICENSE
nasa           @nasa open source agreement
sleepycat      @sleepycat LICENSE
zpl            @zope public LICENSE
apsl           @apple public source LICENSE
ms-pl          @microsoft (public|permissive) LICENSE
ms-rl          @microsoft reciprocal LICENSE
rpl            @reciprocal public LICENSE
upl            universal @permissive LICENSE
sspl           @server side public LICENSE
sspl           @sspl
elastic        @elastic LICENSE
polyform       @polyform (noncommercial|shield|strict|perimeter|small business|free trial|internal use)
commons-clause @commons clause
hippocratic    @hippocratic LICENSE
cecill         @cecill
unlicense      the @unlicense
unlicense      @unlicense org
wtfpl          @wtfpl
beerware       @beer ware LICENSE
beerware       @beerware
openrail       @openrail( m)?
openrail       @responsible ai LICENSE
odbl           open @database LICENSE
odbl           @odbl
odc-by         open data @commons attribution LICENSE
pddl           public @domain dedication and LICENSE
ogl            open @government LICENSE
opl            open @publication LICENSE
lal            free @art LICENSE
cc0-1.0        @cc0
cc0-1.0        creative @commons zero
"""

# Rights statements that do not name a specific license.
_HINT_PATTERNS = r"""
creative-commons creative @commons( LICENSE)?
public-domain    (released|placed|dedicated|is|are) (in|into|to) the public @domain
public-domain    no known @copyright restrictions
public-domain    no rights @reserved
public-domain    @gemeinfrei
public-domain    dans le @domaine public
public-domain    (de|en el) @dominio público
proprietary      all rights @reserved
proprietary      alle rechte @vorbehalten
proprietary      tous droits @réservés
proprietary      todos (los derechos|os direitos) @reservados
proprietary      tutti i diritti( sono)? @riservati
proprietary      alle rechten @voorbehouden
proprietary      @proprietary and confidential
proprietary      confidential and @proprietary
proprietary      end user LICENSE @agreement
proprietary      unauthori[sz]ed (copying|reproduction|use|distribution)( \S+){0,6}? @prohibited
proprietary      may( not)? be @reproduced( \S+){0,14}? without( the)?( prior| express)*( written)? (permission|consent)
non-commercial   for (personal (and )?)?non @commercial (use|purposes) only
non-commercial   for (personal (and )?)?@noncommercial (use|purposes) only
non-commercial   not for @commercial use
research-only    for (academic |non commercial )?@research (use|purposes) only
no-training      (may|must|shall) not be used (to|for) @(train|training) (ai|artificial intelligence|machine learning)
no-training      text and data @mining( \S+){0,6}? (reserved|prohibited)
some-reserved    some rights @reserved
copyleft         @copyleft
"""

# Maps each GNU license's short name to its full-name pattern and published versions.
_GNU_LICENSES = {
    "agpl": ("@affero general public LICENSE", ("3 0",)),
    "lgpl": ("(lesser|library) @general public LICENSE", ("3 0", "2 1", "2 0")),
    "gpl": ("@general public LICENSE", ("3 0", "2 0", "1 0")),
    "gfdl": ("free @documentation LICENSE", ("1 3", "1 2", "1 1")),
}
# Creative Commons license codes, longest first, and patterns for their unabbreviated terms.
_CC_LICENSES = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv[a-z]*( works)?",
    "sa": "share ?alike",
}
_CC_VERSIONS = ("4 0", "3 0", "2 5", "2 0", "1 0")


def _generate_gnu_rules() -> Iterator[str]:
    suffix_patterns = {"-or-later": " or( at your option)?( any)? later", "": ""}
    for short_name, (name, versions) in _GNU_LICENSES.items():
        full_name_pattern = f"{name}( {short_name})?( as published by the free software foundation)?( either)?"
        for version, (suffix, suffix_pattern) in product(
            versions, suffix_patterns.items()
        ):
            label = f"{short_name}-{version.replace(' ', '.')}{suffix}"
            major = version[0]
            rest = (
                version[1:].replace(" 0", "( 0)?")
                + f"( of the LICENSE)?{suffix_pattern}"
            )
            yield f"{label} (gnu )?{full_name_pattern} V{major}{rest}"
            yield f"{label} (gnu )?@{short_name} V{major}{rest}"
            yield f"{label} (gnu )?@({short_name}{major}|{short_name}v{major}){rest}"


def _generate_cc_rules(versions: tuple[str, ...]) -> Iterator[str]:
    for code, version in product(_CC_LICENSES, versions):
        label = "-".join(["cc", *code.split(), *version.replace(" ", ".").split()])
        terms_pattern = " ".join(_CC_TERMS[term] for term in code.split())
        version_pattern = version and f" V{version}"
        yield f"{label} @cc {code}{version_pattern}"
        yield f"{label} creative @commons( LICENSE)? ({terms_pattern}|{code})( LICENSE)?{version_pattern}"
        yield f"{label} @creativecommons org licenses {code}{version_pattern}"


RULES = (
    *parse_signatures(
        VERSIONED,
        "\n".join(
            [
                *_generate_gnu_rules(),
                *_generate_cc_rules(_CC_VERSIONS),
                _VERSION_PATTERNS,
            ]
        ),
    ),
    *parse_signatures(WORDING, _LICENSE_TEXT_PATTERNS),
    *parse_signatures(NAMED, "\n".join([*_generate_cc_rules(("",)), _NAME_PATTERNS])),
    *parse_signatures(HINTED, _HINT_PATTERNS),
)
