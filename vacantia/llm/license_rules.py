"""License detection rules as (label, keyword, pattern) tuples, in priority order.

Each pattern is a regular expression over lowercase tokens joined by single spaces, so punctuation,
comment markers and line breaks are ignored: ``Apache-2.0`` normalizes to ``apache 2 0``. ``\\w+``
matches any single token. The keyword is a prefilter: it must appear in every match, and the rule
is skipped for texts that do not contain it.
"""

# SPDX license identifiers.
TAGS = (
    ("agpl-3.0", "spdx", "spdx license identifier agpl 3 0( only| or later)?"),
    ("lgpl-3.0", "spdx", "spdx license identifier lgpl 3 0( only| or later)?"),
    ("lgpl-2.1", "spdx", "spdx license identifier lgpl 2 1( only| or later)?"),
    ("lgpl-2.0", "spdx", "spdx license identifier lgpl 2 0( only| or later)?"),
    ("gpl-3.0", "spdx", "spdx license identifier gpl 3 0( only| or later)?"),
    ("gpl-2.0", "spdx", "spdx license identifier gpl 2 0( only| or later)?"),
    ("apache-2.0", "spdx", "spdx license identifier apache 2 0"),
    ("mit-0", "spdx", "spdx license identifier mit 0"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("bsd-2-clause", "spdx", "spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx", "spdx license identifier bsd 3 clause"),
    ("bsd-4-clause", "spdx", "spdx license identifier bsd 4 clause"),
    ("0bsd", "spdx", "spdx license identifier 0bsd"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("mpl-2.0", "spdx", "spdx license identifier mpl 2 0"),
    ("epl-2.0", "spdx", "spdx license identifier epl 2 0"),
    ("epl-1.0", "spdx", "spdx license identifier epl 1 0"),
    ("bsl-1.0", "spdx", "spdx license identifier bsl 1 0"),
    ("busl-1.1", "spdx", "spdx license identifier busl 1 1"),
    ("cc0-1.0", "spdx", "spdx license identifier cc0 1 0"),
    ("unlicense", "spdx", "spdx license identifier unlicense"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("x11", "spdx", "spdx license identifier x11"),
    ("postgresql", "spdx", "spdx license identifier postgresql"),
    ("custom", "licenseref", r"spdx license identifier licenseref \w+"),
)

# Phrases from license texts and their standard notices.
TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial",
    ),
    (
        "bsl-1.0",
        "organization",
        "granted free of charge to any person or organization obtaining",
    ),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "hpnd",
        "fee",
        "software and its documentation for any purpose and without fee is hereby",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "used to endorse or promote products derived from this software",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "agpl",
        "cooperation",
        "cooperation with the community in the case of network server",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "is a free copyleft license for software and other kinds of works",
    ),
    ("lgpl", "redistribute", "this library is free software you can redistribute it"),
    ("gpl", "redistribute", "this program is free software you can redistribute it"),
    ("gfdl", "invariant", "with no invariant sections (with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        "the accompanying program is provided under the terms of this eclipse",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php( software)? freely available from"),
    ("artistic", "perl", "under the same terms as (the )?perl( 5)?( \\w+){0,3} itself"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this \\w+ via any medium is strictly",
    ),
)

# License URLs.
LINKS = (
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl( 3 0)?"),
    ("lgpl-2.1", "gnu", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl( 3 0)?"),
    ("gpl-2.0", "gnu", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl( 3 0)?"),
    ("gfdl", "gnu", "gnu org (licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
)

# License names that include a version or variant.
VERSIONS = (
    (
        "agpl-3.0",
        "affero",
        "affero (general public licen[sc]e|gpl) (version |v ?)?3( 0)?",
    ),
    ("agpl-3.0", "agpl", "agpl (version |v ?)?3( 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "lgpl-3.0",
        "lesser",
        "lesser (general public licen[sc]e|gpl) (version |v ?)?3( 0)?",
    ),
    ("lgpl-2.1", "lesser", "lesser (general public licen[sc]e|gpl) (version |v ?)?2 1"),
    ("lgpl-2.0", "library", "library general public licen[sc]e (version |v ?)?2( 0)?"),
    ("lgpl-3.0", "lgpl", "lgpl (version |v ?)?3( 0)?"),
    ("lgpl-2.1", "lgpl", "lgpl (version |v ?)?2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "agpl-3.0",
        "affero",
        r"affero general public license as published by( \w+){4,5} version 3",
    ),
    (
        "lgpl-3.0",
        "lesser",
        r"lesser general public license as published by( \w+){4,5} version 3",
    ),
    (
        "lgpl-2.1",
        "lesser",
        r"lesser general public license as published by( \w+){4,5} version 2 1",
    ),
    (
        "gpl-3.0",
        "published",
        r"general public license as published by( \w+){4,5} version 3",
    ),
    (
        "gpl-2.0",
        "published",
        r"general public license as published by( \w+){4,5} version 2",
    ),
    ("gpl-3.0", "general", "general public licen[sc]e (gpl )?(version |v ?)?3( 0)?"),
    ("gpl-2.0", "general", "general public licen[sc]e (gpl )?(version |v ?)?2( 0)?"),
    ("gpl-1.0", "general", "general public licen[sc]e (version |v ?)1( 0)?"),
    ("gpl-3.0", "gpl", "gpl (version |v ?)?3( 0)?"),
    ("gpl-2.0", "gpl", "gpl (version |v ?)?2( 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gfdl-1.3", "documentation", "free documentation licen[sc]e (version |v ?)?1 3"),
    ("gfdl-1.2", "documentation", "free documentation licen[sc]e (version |v ?)?1 2"),
    ("apache-2.0", "apache", "apache (software )?licen[sc]e (version |v ?)?2( 0)?"),
    ("apache-2.0", "apache", "apache v?2( 0)? licen[sc]ed?"),
    ("apache-2.0", "apache", "(licen[sc]e|under( the)?) apache v?2( 0)?"),
    ("apache-1.1", "apache", "apache (software )?licen[sc]e (version |v ?)?1 1"),
    ("mit-0", "attribution", "mit no attribution( licen[sc]e)?"),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (4|four) clause|(4|four) clause bsd|original bsd licen[sc]e",
    ),
    ("bsd-3-clause", "bsd", "bsd (3|three) clause|(3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(new|modified|revised) bsd licen[sc]e"),
    (
        "bsd-2-clause",
        "bsd",
        "bsd (2|two) clause|(2|two) clause bsd|simplified bsd licen[sc]e",
    ),
    ("0bsd", "bsd", "bsd (0|zero) clause|(0|zero) clause bsd"),
    ("mpl-2.0", "mozilla", "mozilla public licen[sc]e (version |v ?)?2( 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e (version |v ?)?1 1"),
    ("mpl-2.0", "mpl", "mpl (version |v ?)?2 0"),
    ("mpl-1.1", "mpl", "mpl (version |v ?)?1 1"),
    ("epl-2.0", "eclipse", "eclipse public licen[sc]e (version |v ?)?2( 0)?"),
    ("epl-1.0", "eclipse", "eclipse public licen[sc]e (version |v ?)?1( 0)?"),
    ("eupl-1.2", "eupl", "eupl (version |v ?)?1 2"),
    ("eupl-1.1", "eupl", "eupl (version |v ?)?1 1"),
    ("cddl-1.1", "cddl", "cddl (version |v ?)?1 1"),
    ("cddl-1.0", "cddl", "cddl (version |v ?)?1 0"),
    ("artistic-2.0", "artistic", "artistic licen[sc]e (version |v ?)?2( 0)?"),
    ("artistic-1.0", "artistic", "artistic licen[sc]e (version |v ?)?1( 0)?"),
    ("afl-3.0", "academic", "academic free licen[sc]e (afl )?(version |v ?)?3( 0)?"),
    ("osl-3.0", "software", "open software licen[sc]e (osl )?(version |v ?)?3( 0)?"),
    (
        "ecl-2.0",
        "educational",
        "educational community licen[sc]e (version |v ?)?2( 0)?",
    ),
    ("elastic-2.0", "elastic", "elastic licen[sc]e (version |v ?)?2( 0)?"),
    ("ofl-1.1", "font", "open font licen[sc]e (version |v ?)?1 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by ([1-4] [05]|licen[sc]e)|under (a |the )?cc by"),
    (
        "cc-by-nc-nd",
        "attribution",
        "attribution non ?commercial no ?deriv(s|atives|ative works)",
    ),
    ("cc-by-nc-sa", "attribution", "attribution non ?commercial share ?alike"),
    ("cc-by-nc", "attribution", "attribution non ?commercial"),
    ("cc-by-nd", "attribution", "attribution no ?deriv(s|atives|ative works)"),
    ("cc-by-sa", "attribution", "attribution share ?alike"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "commerciale", "attribution pas d utilisation commerciale"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "atribución", "atribución no ?comercial"),
    ("cc-by-sa", "atribución", "atribución compartir ?igual"),
    ("cc-by", "commons", "creative commons (attribution|namensnennung|atribución)"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    (
        "cdla-permissive",
        "permissive",
        "(cdla|community data licen[sc]e agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(cdla|community data licen[sc]e agreement) sharing"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
)

# The three most common names. Their positions are always reported, even inside a longer name.
BASE = (
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

# Other license and license family names.
NAMES = (
    ("agpl", "affero", "affero (general public licen[sc]e|gpl)"),
    ("agpl", "agpl", "(gnu|under( the)?) agpl|agpl licen[sc]ed?"),
    ("lgpl", "lesser", "lesser (general public licen[sc]e|gpl)"),
    ("lgpl", "library", "library general public licen[sc]e"),
    ("lgpl", "lgpl", "(gnu|under( the)?) lgpl|lgpl licen[sc]ed?"),
    ("gpl", "licence", "general public licence|licence publique générale"),
    ("gpl", "licencia", "licencia pública general"),
    ("gpl", "gpl", "(gnu|under( the)?) gpl|gpl licen[sc]ed?"),
    ("gfdl", "documentation", "free documentation licen[sc]e"),
    ("apache", "apache", "apache (software licen[sc]e|licence|licensed|lizenz)"),
    ("mit", "mit", "mit (licence|licensed|style licen[sc]e)|(licen[sc]e|licencia) mit"),
    ("mit", "expat", "expat licen[sc]e"),
    ("x11", "x11", "x11 licen[sc]e"),
    ("bsd", "bsd", "bsd (style |like )?licen[sc]ed?|licen[sc]e bsd"),
    ("bsd-2-clause", "freebsd", "freebsd licen[sc]e"),
    ("isc", "isc", "isc licen[sc]ed?|licen[sc]e isc"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("npl", "netscape", "netscape public licen[sc]e"),
    ("epl", "eclipse", "eclipse public licen[sc]e"),
    ("edl", "eclipse", "eclipse distribution licen[sc]e"),
    ("cpl", "common", "common public licen[sc]e"),
    ("cpal", "attribution", "common public attribution licen[sc]e"),
    ("cddl", "distribution", "common development and distribution licen[sc]e"),
    ("ipl", "ibm", "ibm public licen[sc]e"),
    ("eupl", "european", "european union public licen[sc]e"),
    ("cecill", "cecill", "cecill (free software )?licen[sc]e|licence cecill"),
    ("bsl-1.0", "boost", "boost software licen[sc]e"),
    ("busl-1.1", "business", "business source licen[sc]e"),
    ("sspl", "server", "server side public licen[sc]e"),
    ("fsl", "functional", "functional source licen[sc]e"),
    ("commons-clause", "commons", "commons clause (licen[sc]e|restriction|condition)"),
    ("zlib", "zlib", "zlib (libpng )?licen[sc]e"),
    ("libpng", "libpng", "libpng licen[sc]e"),
    ("unlicense", "unlicense", "(the|licen[sc]e) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware( licen[sc]e)?"),
    ("artistic", "artistic", "(perl|clarified|under the) artistic licen[sc]e"),
    ("afl", "academic", "academic free licen[sc]e"),
    ("psf", "python", "python software foundation licen[sc]e"),
    ("php", "php", "php licen[sc]e"),
    ("ruby", "ruby", "ruby (s )?licen[sc]e"),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("openssl", "openssl", "openssl licen[sc]e"),
    ("oldap", "openldap", "openldap public licen[sc]e"),
    ("ncsa", "ncsa", "ncsa open source licen[sc]e"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    ("apsl", "apple", "apple public source licen[sc]e"),
    ("upl", "permissive", "universal permissive licen[sc]e"),
    ("mulan", "mulan", "mulan (psl|permissive software licen[sc]e)"),
    ("blueoak", "oak", "blue oak model licen[sc]e"),
    ("hippocratic", "hippocratic", "hippocratic licen[sc]e"),
    ("lppl", "latex", "latex project public licen[sc]e"),
    ("zpl", "zope", "zope public licen[sc]e"),
    ("sleepycat", "sleepycat", "sleepycat (public )?licen[sc]e"),
    ("vim", "vim", "vim licen[sc]e"),
    ("w3c", "w3c", "w3c (software |document )?(notice and |and document )?licen[sc]e"),
    ("unicode", "unicode", "unicode (inc )?licen[sc]e"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("cern-ohl", "cern", "cern (ohl|open hardware licen[sc]e)"),
    ("ofl", "font", "open font licen[sc]e"),
    ("odbl", "database", "open database licen[sc]e"),
    ("odc-by", "commons", "open data commons attribution"),
    ("pddl", "dedication", "public domain dedication and licen[sc]e"),
    ("ogl", "government", "open government licen[sc]e"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", "free art licen[sc]e|licence art libre"),
    ("opl", "publication", "open publication licen[sc]e"),
    ("openrail", "openrail", "openrail"),
    ("openrail", "rail", "(creativeml|bigscience) (open )?rail"),
)

# Rights statements that do not name a specific license.
STATEMENTS = (
    ("creative-commons", "commons", "creative commons (licen[sc]ed?|lizenz)"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated) (in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (work|file|code|software) is in the public domain",
    ),
    (
        "non-commercial",
        "only",
        "for (personal (and )?)?non ?commercial (use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is prohibited",
    ),
    (
        "no-mining",
        "mining",
        "text and data mining (is prohibited|rights (are )?reserved)",
    ),
    (
        "no-mining",
        "train",
        "not be used to train (ai|artificial intelligence|machine learning)",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", "end user licen[sc]e agreement"),
    ("proprietary", "reproduced", r"no part of this \w+ may be reproduced"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

# Maps each rule kind to (confidence score, rules), in priority order.
KINDS = {
    "tag": (1.0, TAGS),
    "text": (0.95, TEXTS),
    "link": (0.9, LINKS),
    "version": (0.9, VERSIONS),
    "base": (0.8, BASE),
    "name": (0.8, NAMES),
    "statement": (0.5, STATEMENTS),
}
