"""Characteristic sentences of licence texts and notices.

Each entry has a label, a priority on the scale of the other licence rules (lower wins),
a keyword that every match holds, and the words of the sentence. Anything but
letters and digits may stand between words, such as line breaks and comment
marks. ``a|b`` is a choice, ``word?`` and ``a|b?`` may be missing, and ``...`` stands for
any text of up to 3,000 bytes. Where one text is the beginning of another, the
longer match wins.
"""

from __future__ import annotations

WORDINGS = [
    # BSD family: the clauses that follow the common beginning tell the versions apart.
    ("bsd-4", 0, "advertising", "redistribution and use in source and binary forms ... all advertising materials mentioning features or use of this software must display the following acknowledgement ... without specific prior written permission"),
    ("bsd-3", 0, "endorse", "redistribution and use in source and binary forms ... used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-2", 0, "redistributions", "redistribution and use in source and binary forms ... redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or? other materials provided with the distribution this software is provided"),
    ("bsd", 1, "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", 1, "redistribution", "redistribution and use in source and binary forms are permitted provided that the above copyright notice"),
    ("bsd-4", 2, "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("bsd-3", 2, "contributors", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("bsd", 2, "bsd", "governed by a bsd style license that can be found in the license file"),
    ("bsd-3-clear", 1, "patent", "no express or implied licenses to any party's patent rights are granted by this license"),
    ("bsd-2-patent", 1, "receiving", "subject to the terms and conditions of this license each copyright holder and contributor hereby grants to those receiving rights under this license a perpetual worldwide"),
    # MIT family.
    ("mit-0", 0, "furnished", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files ... to whom the software is furnished to do so the software is provided as is"),
    ("x11", 0, "obtaining", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files ... except as contained in this notice the name|names of"),
    ("mit", 1, "furnished", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files ... to whom the software is furnished to do so subject to the following conditions"),
    ("mit", 2, "obtaining", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", 3, "permission", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("ncsa", 0, "deal", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files ... to deal with the software without restriction ... to whom the software is furnished to do so subject to the following conditions"),
    ("boost", 0, "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl", 0, "font", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("unicode", 0, "unicode", "permission is hereby granted free of charge to any person obtaining a copy of the? unicode data files"),
    ("unicode", 0, "data", "permission is hereby granted free of charge to any person obtaining a copy of data files and any associated documentation"),
    # Permissions to use, copy and modify.
    ("isc", 0, "fee", "permission to use copy modify and or? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", 0, "fee", "permission to use copy modify and or? distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("hpnd", 0, "documentation", "permission to use copy modify and? distribute and? sell? this software and its documentation for any purpose"),
    ("postgresql", 0, "agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", 1, "suitability", "makes no representations about the suitability of? this software for any purpose"),
    ("curl", 0, "except", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software is provided as is ... except as contained in this notice"),
    ("fsfap", 0, "medium", "copying and distribution of this file with or without modification are permitted in any medium without royalty provided the copyright notice and this notice are preserved"),
    ("fsful", 0, "configure", "this configure script is free software the free software foundation gives unlimited permission to copy distribute and modify it"),
    ("fsfullr", 0, "unlimited", "this file is free software the free software foundation gives unlimited permission to copy and or? distribute it with or without modifications"),
    # zlib and other short permissive texts.
    ("zlib", 0, "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", 1, "altered", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("zlib", 1, "commercial", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("libpng", 0, "png", "the png reference library is supplied as is"),
    ("ijg", 0, "jpeg", "this software is based in part on the work of the independent jpeg group"),
    ("wtfpl", 0, "fuck", "you just do what the fuck you want to"),
    ("wtfpl", 0, "fuck", "do what the fuck you want to public license"),
    ("beerware", 0, "beer", "you can do whatever you want with this stuff if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ("json", 0, "evil", "the software shall be used for good not evil"),
    ("blue-oak", 0, "contributor", "each contributor licenses you to do everything with this software that would otherwise infringe that contributor's copyright in it"),
    ("openssl", 0, "openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ssleay", 0, "cryptographic", "this product includes cryptographic software written by eric young"),
    ("vim", 0, "vim", "there are no restrictions on distributing unmodified copies of vim except that they must include this license text"),
    ("tcl", 0, "verbatim", "the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose provided that existing copyright notices are retained in all copies and that this notice is included verbatim in any distributions"),
    ("ruby", 0, "verbatim", "you may make and give away verbatim copies of the source form of the software without restriction provided that you duplicate all of the original copyright notices and associated disclaimers"),
    ("python", 0, "psf", "psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform and or? display publicly"),
    ("python", 1, "python", "this license agreement is between the python software foundation"),
    ("php", 0, "php", "products derived from this software may not be called php nor may php appear in their name"),
    ("php", 1, "php", "this product includes php software freely available from"),
    ("php", 0, "php", "this source file is subject to version 3 01? of the php license"),
    # Public domain.
    ("unlicense", 0, "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", 1, "compiled", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary"),
    ("cc0", 0, "waives", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer's copyright and related rights"),
    ("cc0", 1, "dedicated", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    ("cc0", 1, "waived", "to the extent possible under law ... has|have waived all copyright and related or neighboring rights"),
    ("public-domain", 2, "domain", "this software|file|code|work|program is in the public domain"),
    ("public-domain", 2, "domain", "released|placed|dedicated into|in|to the public domain"),
    ("public-domain", 2, "disclaims", "the author disclaims copyright to this source code"),
    ("pddl", 0, "relinquishes", "dedicates the work to the public domain for the benefit of the public and relinquishes all rights"),
    # Apache.
    ("apache-2", 0, "compliance", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2", 0, "apache", "apache license version 2 0 january 2004"),
    ("apache-2", 0, "contributor", "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2", 1, "asf", "the asf licenses this file to you under the apache license version 2 0"),
    ("apache-2", 1, "apache", "apache org licenses license 2 0"),
    ("apache-1.1", 0, "apache", "redistribution and use in source and binary forms ... this product includes software developed by the apache software foundation"),
    ("apache-1.1", 1, "apache", "this product includes software developed by the apache software foundation"),
    ("apache-1.0", 0, "apache", "this product includes software developed by the apache group for use in the apache http server project"),
    ("ecl-2", 0, "educational", "licensed under the educational community license version 2 0"),
    # GNU licences: texts first, then notices.
    ("gpl-2", 0, "june", "gnu general public license version 2 june 1991"),
    ("gpl-3", 0, "june", "gnu general public license version 3 29 june 2007"),
    ("gpl-1", 0, "february", "gnu general public license version 1 february 1989"),
    ("lgpl", 0, "february", "gnu lesser general public license version 2 1 february 1999"),
    ("lgpl", 0, "june", "gnu library general public license version 2 june 1991"),
    ("lgpl", 0, "june", "gnu lesser general public license version 3 29 june 2007"),
    ("agpl-3", 0, "november", "gnu affero general public license version 3 19 november 2007"),
    ("gfdl", 0, "documentation", "gnu free documentation license version 1 1|2|3"),
    ("gpl", 1, "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl", 1, "freedom", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended to guarantee your freedom"),
    # Here these texts name a sister licence without being under it.
    ("gpl", 0, "proprietary", "does not permit incorporating your program into proprietary programs ... use the gnu lesser|library general public license instead of this license"),
    ("gpl", 0, "covered", "software is covered by the gnu library|lesser general public license instead"),
    ("gpl-3", 0, "affero", "use with the gnu affero general public license ... special requirements of the gnu affero general public license"),
    ("agpl-3", 0, "interaction", "remote network interaction use with the gnu general public license ... remain governed by version 3 of the gnu general public license"),
    ("gpl-2", 0, "redistribute", "you can redistribute it and or? modify it under the terms of the gnu general public license as published by the free software foundation either? version 2"),
    ("gpl-3", 0, "redistribute", "you can redistribute it and or? modify it under the terms of the gnu general public license as published by the free software foundation either? version 3"),
    ("gpl", 1, "redistribute", "you can redistribute it and or? modify it under the terms of the gnu general public license"),
    ("lgpl", 0, "lesser", "under the terms of the gnu lesser general public license as published by the free software foundation either? version 2 1"),
    ("lgpl", 0, "lesser", "under the terms of the gnu lesser general public license as published by the free software foundation either? version 3"),
    ("lgpl", 0, "library", "under the terms of the gnu library general public license as published by the free software foundation either? version 2"),
    ("agpl-3", 0, "affero", "under the terms of the gnu affero general public license as published by the free software foundation either? version 3"),
    ("agpl-3", 1, "interacting", "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("gfdl", 0, "document", "permission is granted to copy distribute and or? modify this document under the terms of the gnu free documentation license"),
    ("gpl", 1, "program", "you should have received a copy of the gnu general public license along with this program"),
    ("lgpl", 1, "received", "you should have received a copy of the gnu lesser|library general public license along with this library|program"),
    ("agpl-3", 1, "affero", "you should have received a copy of the gnu affero general public license along with this program"),
    ("gpl-classpath", 0, "exception", "linking this library statically or dynamically with other modules is making a combined work based on this library ... as a special exception"),
    ("gpl-bison", 0, "bison", "as a special exception you may create a larger work that contains part or all of the bison parser skeleton"),
    ("gpl-autoconf", 0, "autoconf", "as a special exception to the gnu general public license if you distribute this file as part of a program that contains a configuration script generated by autoconf"),
    # Other copyleft texts and notices.
    ("mpl-2", 0, "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", 1, "incompatible", "this source code form is incompatible with secondary licenses as defined by the mozilla public license"),
    ("mpl-1.1", 0, "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-1.0", 0, "mozilla", "the contents of this file are subject to the mozilla public license version 1 0"),
    ("npl", 0, "netscape", "the contents of this file are subject to the netscape public license"),
    ("epl-2", 0, "eclipse", "made available under the terms of the eclipse public license v|version? 2 0"),
    ("epl", 0, "eclipse", "the accompanying program is provided under the terms of this eclipse public license"),
    ("epl-1", 0, "eclipse", "made available under the terms of the eclipse public license v1|1 0"),
    ("cpl", 0, "common", "the accompanying program is provided under the terms of this common public license"),
    ("ipl", 0, "ibm", "the accompanying program is provided under the terms of this ibm public license"),
    ("cddl", 0, "distribution", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("cpal", 0, "attribution", "the contents of this file are subject to the common public attribution license"),
    ("apsl", 0, "apple", "this file contains original code and or? modifications of original code as defined in and that are subject to the apple public source license"),
    ("qpl", 0, "distributed", "this file may be distributed under the terms of the q public license"),
    ("osl-3", 0, "licensed", "licensed under the open software license version 3 0"),
    ("afl-3", 0, "academic", "licensed under the academic free license version 3 0"),
    ("eupl", 0, "eupl", "licensed under the eupl"),
    ("eupl", 0, "european", "this european union public licence the eupl applies to the work"),
    ("cecill", 0, "cecill", "this software is governed by the cecill b|c? license under french law"),
    ("artistic-2", 0, "package", "this license establishes the terms under which a given free software package may be copied modified distributed and or? redistributed"),
    ("artistic", 0, "artistic", "the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control"),
    ("perl", 0, "perl", "you can redistribute it and or? modify it under the same terms as perl itself"),
    ("lppl", 0, "latex", "this work may be distributed and or? modified under the conditions of the latex project public license"),
    ("ms-pl", 0, "microsoft", "microsoft public license ms pl this license governs use of the accompanying software"),
    ("ms-rl", 0, "reciprocal", "reciprocal grants for any file you distribute that contains code from the software"),
    ("sspl", 0, "service", "if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available"),
    ("bsl-1.1", 0, "production", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("elastic-2", 0, "managed", "you may not provide the software to third parties as a hosted or managed service"),
    ("commons-clause", 0, "sell", "the grant of rights under the license will not include and the license does not grant to you the right to sell the software"),
    ("odbl", 0, "database", "made available under the open database license"),
    ("odbl", 1, "database", "the open database license odbl is a license agreement intended to allow users to freely share modify and use this database"),
    ("odc-by", 0, "commons", "made available under the open data commons attribution license"),
    # Creative Commons deeds and notices.
    ("cc-by-nc-sa", 0, "creative", "licensed under a|the creative commons attribution non? noncommercial|commercial share? sharealike|alike"),
    ("cc-by-nc-nd", 0, "creative", "licensed under a|the creative commons attribution non? noncommercial|commercial no? noderivatives|noderivs|derivatives|derivs"),
    ("cc-by-sa", 0, "creative", "licensed under a|the creative commons attribution share? sharealike|alike"),
    ("cc-by-nc-sa", 0, "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", 0, "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc", 1, "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-sa", 0, "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", 0, "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by", 2, "creativecommons", "creativecommons org licenses by"),
    ("cc0", 0, "creativecommons", "creativecommons org publicdomain zero"),
    # Reserved rights and terms of companies.
    ("oracle-bcl", 0, "oracle", "oracle binary code license agreement"),
    ("intel-simplified", 0, "intel", "intel simplified software license"),
    ("nvidia", 0, "nvidia", "any use reproduction disclosure or distribution of this software and related documentation without an express license agreement from nvidia corporation"),
    ("llama", 0, "llama", "llama 2? 3? community license agreement"),
    ("openrail", 0, "responsible", "responsible ai license"),
    ("proprietary", 2, "confidential", "this software is the confidential and proprietary information of"),
    ("proprietary", 2, "unauthorized", "unauthorized copying of this file via any medium is strictly prohibited"),
]
