"""Detection signatures for common licenses, in priority order.

Patterns match whole words in text normalized to lowercase words separated by single spaces, so "GPL-3.0" becomes
"gpl 3 0". Every match must contain one of the rule's keywords. Patterns support three macros: <lic> for either
spelling of "license", <v> for an optional "version" prefix, and <under> for license grant phrases.
"""

import re
from typing import NamedTuple


class LicenseSignature(NamedTuple):
    """A license detection rule. An unlabeled rule reports no license and only suppresses detections within its match."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_PATTERN_MACROS = {
    "<lic>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<under>": "(?:licen[cs]ed|released|distributed|published|available) under (?:the terms of )?(?:the |an? )?",
}

# Statements that a license does not apply.
_NEGATION_RULES = r"""
-  gpl gplv2 gplv3 lgpl agpl    (?:not|no longer|never) <under>(?:gnu )?(?:[al]?gpl(?: <v>[23])?|gplv[23])(?: <lic>)?
-  gnu                          (?:not|no longer|never) <under>gnu (?:lesser |affero )?general public <lic>(?: <v>[23])?
-  mit apache bsd               (?:not|no longer|never) <under>(?:mit|apache|bsd)(?: <lic>)?(?: <v>2(?: 0)?)?
-  domain                       (?:not|no longer|not yet) in the public domain
"""

# SPDX identifiers and canonical license URLs.
_IDENTIFIER_RULES = r"""
mit                 spdx        spdx <lic> identifier mit
mit-0               spdx        spdx <lic> identifier mit 0
apache-2            spdx        spdx <lic> identifier apache 2 0
gpl-2               spdx        spdx <lic> identifier gpl 2 0(?: only| or later)?
gpl-3               spdx        spdx <lic> identifier gpl 3 0(?: only| or later)?
lgpl-2              spdx        spdx <lic> identifier lgpl 2 [01](?: only| or later)?
lgpl-3              spdx        spdx <lic> identifier lgpl 3 0(?: only| or later)?
agpl-3              spdx        spdx <lic> identifier agpl 3 0(?: only| or later)?
bsd-2-clause        spdx        spdx <lic> identifier bsd 2 clause
bsd-3-clause        spdx        spdx <lic> identifier bsd 3 clause
isc                 spdx        spdx <lic> identifier isc
mpl-2               spdx        spdx <lic> identifier mpl 2 0
zlib                spdx        spdx <lic> identifier zlib
boost               spdx        spdx <lic> identifier bsl 1 0
unlicense           spdx        spdx <lic> identifier unlicense
mit                 opensource  opensource org licenses? mit(?: license php)?
bsd-2-clause        opensource  opensource org licenses? bsd 2 clause
bsd-3-clause        opensource  opensource org licenses? bsd 3 clause
isc                 opensource  opensource org licenses? isc
apache-2            apache      apache org licenses license 2 0
gpl-2               gnu         gnu org licenses (?:old licenses )?gpl 2 0
gpl-3               gnu         gnu org licenses gpl 3 0
lgpl-2              gnu         gnu org licenses (?:old licenses )?lgpl 2 [01]
lgpl-3              gnu         gnu org licenses lgpl 3 0
agpl-3              gnu         gnu org licenses agpl(?: 3 0)?
gfdl                gnu         gnu org (?:licenses|copyleft) fdl(?: 1 [123])?
mpl-2               mozilla     mozilla org (?:en us )?mpl 2 0
epl-1               eclipse     eclipse org legal epl v10
epl-2               eclipse     eclipse org legal epl (?:2 0|v20)
boost               boost       boost org license 1 0 txt
unlicense           unlicense   unlicense org
ofl                 sil         scripts sil org ofl
wtfpl               wtfpl       wtfpl net
cc-by               creativecommons     creativecommons org licenses by [1-4] [05]
cc-by-sa            creativecommons     creativecommons org licenses by sa(?: [1-4] [05])?
cc-by-nd            creativecommons     creativecommons org licenses by nd(?: [1-4] [05])?
cc-by-nc            creativecommons     creativecommons org licenses by nc(?: [1-4] [05])?
cc-by-nc-sa         creativecommons     creativecommons org licenses by nc sa(?: [1-4] [05])?
cc-by-nc-nd         creativecommons     creativecommons org licenses by (?:nc nd|nd nc)(?: [1-4] [05])?
cc0                 creativecommons     creativecommons org publicdomain zero(?: 1 0)?
public-domain       creativecommons     creativecommons org publicdomain mark(?: 1 0)?
odbl                opendatacommons     opendatacommons org licenses odbl
odc-by              opendatacommons     opendatacommons org licenses by
pddl                opendatacommons     opendatacommons org licenses pddl
ogl-uk              nationalarchives    nationalarchives gov uk doc open government licence
"""

# Excerpts from license texts and standard headers.
_LICENSE_TEXT_RULES = r"""
mit                 hereby          permission is hereby granted free of charge to any person obtaining a copy
mit                 substantial     notice shall be included in all copies or substantial portions of the software
boost               organization    granted free of charge to any person or organization obtaining a copy
apache-2            apache          apache license version 2 0 the license you may not use this file except
apache-2            asf             licensed to the apache software foundation asf under one or more contributor
apache-1            apache          includes software developed by the apache (?:software foundation|group)
gpl-2               gnu             gnu general public <lic> as published by(?: [^ ]+){4,6} version 2
gpl-3               gnu             gnu general public <lic> as published by(?: [^ ]+){4,6} version 3
lgpl-2              gnu             gnu (?:lesser|library) general public <lic> as published by(?: [^ ]+){4,6} version 2
lgpl-3              gnu             gnu lesser general public <lic> as published by(?: [^ ]+){4,6} version 3
agpl-3              affero          gnu affero general public <lic> as published by(?: [^ ]+){4,6} version 3
gfdl                invariant       with no invariant sections no front cover texts and no back cover texts
bsd-4-clause        advertising     all advertising materials mentioning features or use of this software must display
bsd-3-clause        endorse         may be used to endorse or promote products derived from this software
bsd                 redistribution  redistribution and use in source and binary forms with or without modification
isc                 hereby          for any purpose with or without fee is hereby granted provided that the above
0bsd                hereby          for any purpose with or without fee is hereby granted the software is provided
mpl-2               mozilla         source code form is subject to the terms of the mozilla public <lic> v 2 0
mpl-1               mozilla         contents of this file are subject to the mozilla public <lic> version 1 [01]
zlib                misrepresented  the origin of this software must not be misrepresented
unlicense           unencumbered    free and unencumbered software released into the public domain
beerware            beer            you think this stuff is worth it you can buy me a beer in return
json                evil            the software shall be used for good not evil
openssl             openssl         includes software developed by the openssl project
postgresql          agreement       for any purpose without fee and without a written agreement is hereby granted
hpnd                supporting      copyright notice and this permission notice appear in supporting documentation
fsf-all-permissive  royalty         are permitted in any medium without royalty provided the copyright notice
cc0                 waived          waived all copyright and related or neighbou?ring rights
ofl                 font            this font software is licensed under the sil open font <lic>
gutenberg           gutenberg       under the terms of the project gutenberg <lic>
commons-clause      sell            the <lic> does not grant to you the right to sell the software
ogl-uk              sector          contains public sector information licensed under the open government licence
proprietary         reproduced      no part of this [^ ]+ may be reproduced
proprietary         prohibited      unauthori[sz]ed (?:copying|reproduction|use)(?: [^ ]+){0,8} is strictly prohibited
"""

# Three literal phrases. The corpus report counts every occurrence of them.
_BASE_PHRASE_RULES = r"""
mit         mit     under the mit license
apache-2    apache  apache license version 2
cc-by-nc    nc      cc by nc
"""

# Licenses referenced by name.
_NAME_RULES = r"""
agpl-3          affero          (?:gnu )?affero (?:general public <lic>|gpl)(?: agpl)? <v>3
agpl            affero          (?:gnu )?affero (?:general public <lic>|gpl)
lgpl-3          lesser          (?:gnu )?lesser general public <lic>(?: lgpl)? <v>3
lgpl-2          lesser library  (?:gnu )?(?:lesser|library) general public <lic>(?: lgpl)? <v>2
lgpl            lesser library  (?:gnu )?(?:lesser|library) (?:general public <lic>|gpl)
gpl-3           general         (?:gnu )?general public <lic>(?: gpl)? <v>3
gpl-2           general         (?:gnu )?general public <lic>(?: gpl)? <v>2
gpl-1           general         (?:gnu )?general public <lic>(?: gpl)? (?:version |v ?)1
gpl-3           gnu             version 3 of the gnu general public <lic>
gpl-2           gnu             version 2 of the gnu general public <lic>
gpl             gnu             gnu (?:general )?public <lic>
gpl             gnu             licence publique g[éÉe]n[éÉe]rale gnu
gpl             gnu             licencia p[úÚu]blica general (?:de )?gnu
gfdl            gnu             gnu free documentation <lic>
gfdl            gnu             gnu lizenz f[üÜ]r freie dokumentation
gfdl            gnu             licence de documentation libre gnu
apache-2        apache          apache (?:software |public )?<lic> <v>2(?: 0)?
apache-2        apache          apache <v>2(?: 0)? <lic>d?
apache-1        apache          apache (?:software )?<lic> <v>1 [01]
apache          apache          apache (?:software )?<lic>
mit-0           attribution     mit no attribution(?: <lic>)?
mit             license licence licensed licenced   (?:mit|expat|mit x11) (?:style )?<lic>d?
mit             mit             <under>mit
mit             mit             unter der mit lizenz
mit             mit             (?:sous (?:la )?licence|bajo (?:la )?licencia|sob a licen[çÇ]a) mit
x11             x11             x11 <lic>
bsd-4-clause    bsd             (?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd)(?: <lic>)?
bsd-3-clause    bsd             (?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: <lic>)?
bsd-3-clause    bsd             (?:new|modified|revised) bsd <lic>
bsd-2-clause    bsd             (?:(?:2|two) clause bsd|bsd (?:2|two) clause)(?: <lic>)?
bsd-2-clause    bsd freebsd     (?:simplified bsd|freebsd) <lic>
0bsd            bsd             (?:(?:0|zero) clause bsd|bsd zero clause)(?: <lic>)?
bsd             bsd             bsd (?:style |like )?<lic>d?
isc             isc             isc <lic>d?
mpl-2           mozilla         mozilla public <lic>(?: mpl)? <v>2(?: 0)?
mpl-1           mozilla         mozilla public <lic>(?: mpl)? <v>1 [01]
mpl             mozilla         mozilla public <lic>
epl-2           eclipse         eclipse public <lic>(?: epl)? <v>2(?: 0)?
epl-1           eclipse         eclipse public <lic>(?: epl)? <v>1(?: 0)?
epl             eclipse         eclipse public <lic>
edl             eclipse         eclipse distribution <lic>
cddl            development     common development and distribution <lic>
cpl             common          common public <lic>
cpal            attribution     common public attribution <lic>
eupl            european        european union public <lic>
cecill-b        cecill          cecill b(?: <lic>)?
cecill-c        cecill          cecill c(?: <lic>)?
cecill          cecill          (?:<lic> cecill|cecill (?:free software )?<lic>)
artistic-2      artistic        artistic <lic> <v>2(?: 0)?
artistic-1      artistic        (?:perl artistic <lic>|artistic <lic> <v>1 0)
perl            perl            under the same terms as perl itself
boost           boost           boost software <lic>
zlib            zlib            zlib (?:libpng )?<lic>
libpng          libpng          libpng <lic>
psf             python          python software foundation <lic>
php             php             php <lic> <v>3
ruby            ruby            ruby(?: s)? <lic>
postgresql      postgresql      postgresql <lic>
openssl         openssl         openssl <lic>
openldap        openldap        openldap public <lic>
ncsa            ncsa            (?:university of illinois )?ncsa open source <lic>
afl             academic        academic free <lic>
osl             open            open software <lic>
ecl             educational     educational community <lic>
upl             permissive      universal permissive <lic>
blueoak         oak             blue oak model <lic>
mulan           mulan           mulan (?:permissive software <lic>|psl)
ms-pl           microsoft       microsoft public <lic>
ms-rl           microsoft       microsoft reciprocal <lic>
rpl             reciprocal      reciprocal public <lic>
apsl            apple           apple public source <lic>
ipl             ibm             ibm public <lic>
npl             netscape        netscape public <lic>
spl             sun             sun public <lic>
qpl             q               q public <lic>
zpl             zope            zope public <lic>
lppl            latex           latex project public <lic>
erlang          erlang          erlang public <lic>
nasa            nasa            nasa open source agreement
sleepycat       sleepycat       sleepycat (?:public )?<lic>
vim             vim             vim <lic>
w3c             w3c             w3c (?:software (?:notice and |and document )?|document )<lic>
unicode         unicode         unicode (?:inc )?<lic>(?: agreement| v3)?
ofl             font            (?:sil )?open font <lic>
ubuntu-font     ubuntu          ubuntu font <lic>
cern-ohl        cern            cern (?:open hardware <lic>|ohl)
beerware        beer beerware   beer ?ware <lic>
hippocratic     hippocratic     hippocratic <lic>
sspl            server          server side public <lic>
busl            business        business source <lic>
elastic         elastic         elastic <lic>(?: <v>2(?: 0)?)?
fsl             functional      functional source <lic>
polyform-nc     polyform        polyform non ?commercial(?: <lic>)?
polyform        polyform        polyform (?:shield|strict|perimeter|small business|free trial|internal use) <lic>
commons-clause  commons         commons clause(?: <lic> condition| restriction)?
openrail        rail openrail   (?:creativeml |bigscience |bigcode )?open ?rail m
cc-by-nc-sa     attribution     attribution non ?commercial share ?alike
cc-by-nc-nd     attribution     attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc        attribution     attribution non ?commercial
cc-by-sa        attribution     attribution share ?alike
cc-by-nd        attribution     attribution no ?deriv(?:s|atives|ative works)
cc-by           commons         creative commons attribution (?:[1-4] [05]|<lic>|international|unported|only)
cc-by-nc-sa     namensnennung   namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-nd     namensnennung   namensnennung nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-nc        namensnennung   namensnennung nicht ?kommerziell
cc-by-sa        namensnennung   namensnennung weitergabe unter gleichen bedingungen
cc-by-nd        namensnennung   namensnennung keine bearbeitung(?:en)?
cc-by           namensnennung   namensnennung [1-4] [05]
cc-by-nc-sa     commerciale     attribution pas d[ ’]utilisation commerciale partage dans les m[êÊ]mes conditions
cc-by-nc-nd     commerciale     attribution pas d[ ’]utilisation commerciale pas de modification
cc-by-nc        commerciale     attribution pas d[ ’]utilisation commerciale
cc-by-sa        partage         attribution partage dans les m[êÊ]mes conditions
cc-by-nd        attribution     attribution pas de modification
cc-by-nc-sa     atribución reconocimiento   (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc-nd     atribución reconocimiento   (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc        atribución reconocimiento   (?:atribución|reconocimiento) no ?comercial
cc-by-sa        atribución reconocimiento   (?:atribución|reconocimiento) compartir ?igual
cc-by-nd        atribución reconocimiento   (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc0             commons         creative commons (?:zero|cc0)
cc              commons         creative commons <lic>d?
odbl            database        open database <lic>
odc-by          commons         open data commons attribution <lic>
pddl            dedication      public domain dedication (?:and )?<lic>
cdla-permissive     community   community data <lic> agreement permissive
cdla-sharing    community       community data <lic> agreement sharing
ogl-canada      canada          open government <lic> canada
ogl-uk          government      open government <lic> <v>[123] 0
etalab          ouverte         licence ouverte(?: open licence)?
dl-de           datenlizenz     datenlizenz deutschland(?: namensnennung| zero)?
free-art        art             (?:free art <lic>|licence art libre)
public-domain   domain          (?:released|placed|dedicated|donated) (?:in|into|to) the public domain
public-domain   domain          (?:work|file|code|text|image|software|book) is in the public domain
proprietary     agreement       end user <lic> agreement
"""

# Abbreviations, which can be ambiguous and cause false positives.
_ABBREVIATION_RULES = r"""
cc-by-nc-sa     nc              cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd     nc              cc by nc nd(?: [1-4] [05])?
cc-by-sa        cc              cc by sa(?: [1-4] [05])?
cc-by-nd        cc              cc by nd(?: [1-4] [05])?
cc-by           cc              cc by (?:[1-4] [05]|<lic>)
cc0             cc0             cc0(?: 1 0)?(?: universal)?
agpl-3          agpl agplv3     (?:gnu )?(?:agplv3|agpl <v>3(?: 0)?)
lgpl-3          lgpl lgplv3     (?:gnu )?(?:lgplv3|lgpl <v>3(?: 0)?)
lgpl-2          lgpl lgplv2     (?:gnu )?(?:lgplv2|lgpl <v>2)(?: [01])?
gpl-3           gpl gplv3 gpl3  (?:gnu )?(?:gplv?3|gpl (?:version 3|v ?3|3 0))
gpl-2           gpl gplv2 gpl2  (?:gnu )?(?:gplv?2|gpl (?:version 2|v ?2|2 0))
agpl            agpl            (?:gnu agpl|agpl <lic>d?|under the agpl)
lgpl            lgpl            (?:gnu lgpl|lgpl <lic>d?|under the lgpl)
gpl             gpl             (?:gnu gpl|gpl <lic>d?|under the gpl)
gfdl            gfdl fdl        (?:gnu fdl|gfdl <v>1 [123]|under the gfdl)
apache-2        apache          apache 2 0
mpl-2           mpl             mpl <v>2 0
mpl-1           mpl             mpl <v>1 1
epl-2           epl             epl <v>2 0
epl-1           epl             epl <v>1 0
cddl            cddl            cddl <v>1 [01]
eupl            eupl            eupl <v>1 [012]
odbl            odbl            odbl(?: <v>1 0)?
odc-by          odc             odc by(?: <v>1 0)?
ofl             ofl             (?:sil ofl|ofl <v>1 1)
sspl            sspl            sspl <v>1(?: 0)?
busl            busl            busl <v>1 1
0bsd            0bsd            0bsd
wtfpl           wtfpl           wtfpl
unlicense       unlicense       (?:the )?unlicense
"""

# Rights statements that do not name a specific license.
_RIGHTS_RESERVED_RULES = r"""
all-rights-reserved     reserved        all rights reserved
all-rights-reserved     vorbehalten     alle rechte vorbehalten
all-rights-reserved     droits          tous droits r[éÉe]serv[éÉe]s
all-rights-reserved     reservados      (?:todos los derechos reservados|reservados todos los derechos)
all-rights-reserved     reservados      todos os direitos reservados
all-rights-reserved     riservati       tutti i diritti (?:sono )?riservati
all-rights-reserved     voorbehouden    alle rechten voorbehouden
all-rights-reserved     محفوظة          جميع الحقوق محفوظة
proprietary             proprietary     (?:proprietary and confidential|confidential and proprietary)
non-commercial          only            for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
research-only           only            for (?:academic |non commercial )?research (?:use|purposes) only
no-redistribution       redistribute redistributed      (?:do not redistribute|may not be redistributed)
no-text-mining          mining          rights? (?:for|to) text and data mining(?: [^ ]+){0,8} reserved
crown-copyright         crown           crown copyright
public-domain           domain          in the public domain
public-domain           restrictions    no known copyright restrictions
"""


def parse_signatures(table: str, confidence: float) -> tuple[LicenseSignature, ...]:
    """Parse one signature per line: label ("-" for none), keywords and pattern, separated by two or more spaces."""
    rows = (re.split(" {2,}", line) for line in table.strip().splitlines())
    return tuple(
        LicenseSignature(
            None if label == "-" else label,
            tuple(keywords.split()),
            re.sub(r"<\w+>", lambda match: _PATTERN_MACROS[match[0]], pattern),
            confidence,
        )
        for label, keywords, pattern in rows
    )


BASE_SIGNATURES = parse_signatures(_BASE_PHRASE_RULES, 0.9)
SIGNATURES = (
    *parse_signatures(_NEGATION_RULES, 0.0),
    *parse_signatures(_IDENTIFIER_RULES, 1.0),
    *parse_signatures(_LICENSE_TEXT_RULES, 0.95),
    *BASE_SIGNATURES,
    *parse_signatures(_NAME_RULES, 0.9),
    *parse_signatures(_ABBREVIATION_RULES, 0.7),
    *parse_signatures(_RIGHTS_RESERVED_RULES, 0.5),
)
