"""Licences stated in texts: known sentences, and rules over their order.

Known licence sentences are looked for in the normalised text, from where a
sentence or line begins to where one ends.  The identifiers found, in the order
of the text, are then matched against an ordered list of rules; a rule names the
identifiers that must follow each other.  The sentences that a rule explains are
used up, so longer rules stand before the shorter ones that they contain.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names under which notices cite a licence; "License" may follow.
NAMES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MIT", ("MIT", "MIT/X11", "Expat")),
    ("Apache-2.0", ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2", "Apache Software License 2.0")),
    ("BSD-2-Clause", ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD")),
    ("BSD-3-Clause", ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD")),
    ("MPL-2.0", ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0")),
    ("EPL-2.0", ("Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0")),
    ("BSL-1.0", ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License", "BSL 1.0")),
    ("Artistic-2.0", ("Artistic License 2.0", "Artistic 2.0")),
    ("ISC", ("ISC",)),
    ("Zlib", ("zlib", "zlib/libpng")),
    ("Unlicense", ("Unlicense",)),
    ("WTFPL", ("WTFPL", "Do What The Fuck You Want To Public License")),
    ("CC0-1.0", ("CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons Zero v1.0 Universal")),
)
# GNU licences: identifier, name, short name and version.
GNU: tuple[tuple[str, str, str, str], ...] = (
    ("GPL-2.0", "General Public License", "GPL", "2"),
    ("GPL-3.0", "General Public License", "GPL", "3"),
    ("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "LGPL", "3"),
    ("AGPL-3.0", "Affero General Public License", "AGPL", "3"),
)
# Creative Commons licences of version 4.0: the letters and the name of each.
CREATIVE_COMMONS: tuple[tuple[str, str], ...] = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _notices() -> list[tuple[str, str]]:
    """Licence and notice, for every name of every licence."""
    named = [(license, name) for license, names in NAMES for name in names]
    for license, name, short, version in GNU:
        for form in (f"GNU {name}", f"GNU {short}", short):
            for numbered in (f"{form} version {version}", f"{form} v{version}", f"{form} {version}", f"{form}v{version}", f"{form} v{version}.0", f"{form} {version}.0"):
                named += [(license, numbered), *((f"{license}-or-later", f"{numbered} {later}") for later in ("or later", "or any later version"))]
    for letters, name in CREATIVE_COMMONS:
        for form in (f"CC {letters} 4.0", f"Creative Commons {name} 4.0", f"Creative Commons {name} 4.0 International"):
            named.append((f"CC-{letters}-4.0", form))
    spdx = [(license, f"SPDX-License-Identifier: {license}") for license in dict(named)]
    return [(license, f"Licensed under {name}{end}") for license, name in named for end in ("", " License")] + spdx


# Known sentences by identifier, as written in licence texts and notices.  "..." stands
# for up to 25 words, such as the holder's name.  "Licensed under" stands for all usual
# ways to open a notice ("This project is released under the terms of the").
SENTENCES: tuple[tuple[str, str], ...] = (
    ("apache-2-the-license", 'Licensed under Apache License, Version 2.0 (the "License")'),
    ("apache-2-compliance", "you may not use this file except in compliance with the License"),
    ("apache-2-copy", "You may obtain a copy of the License at"),
    ("apache-2-copy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache-2-copy", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"),
    ("apache-2-title", "Apache License Version 2.0, January 2004"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd-advertise", "All advertising materials mentioning features or use of this software must display the following acknowledgement: ..."),
    ("bsd-endorse", "Neither the name of ... may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-endorse", "The name of ... may not be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib-grant", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("boost-grant", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"),
    ("unlicense-grant", "This is free and unencumbered software released into the public domain"),
    ("mpl-2-form", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2-title", "Mozilla Public License Version 2.0"),
    ("epl-2-title", "Eclipse Public License - v 2.0"),
    ("gpl-2.0-title", "GNU General Public License Version 2, June 1991"),
    ("gpl-3.0-title", "GNU General Public License Version 3, 29 June 2007"),
    ("lgpl-2.1-title", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("lgpl-3.0-title", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("agpl-3.0-title", "GNU Affero General Public License Version 3, 19 November 2007"),
    *(
        (f"{license.lower()}-free", f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version")
        for license, name, _, version in GNU
        for work in ("program", "library", "file", "software")
    ),
    *((f"{license.lower()}-under", notice) for license, notice in _notices()),
    ("all-rights", "All rights reserved"),
)

# Licences by the sentences that state them, in the order in which they are tried.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0", ("apache-2-title", "apache-2-the-license", "apache-2-compliance", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-the-license", "apache-2-compliance", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-the-license",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("MPL-2.0", ("mpl-2-title", "mpl-2-form")),
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-2.0", ("mpl-2-form",)),
    ("EPL-2.0", ("epl-2-title",)),
    # The full text of a GNU licence ends with the notice that works may carry.
    *((license, (f"{license.lower()}-title", f"{license.lower()}-free")) for license, *_ in GNU),
    *((license, (f"{license.lower()}-title",)) for license, *_ in GNU),
    *((f"{license}-or-later", (f"{license.lower()}-free",)) for license, *_ in GNU),
    *((license, (f"{license.lower()}-under",)) for license in dict(_notices())),
    ("All-rights-reserved", ("all-rights",)),
)

_ENDS = r"[.:;](?=\s|$)"


# Ways to open a notice, in normalised text.
_VERBS = ("licensed", "released", "distributed", "published", "available", "provided", "covered")
_OPENING = rf"(?:[a-z0-9]+ ){{0,8}}?(?:{'|'.join(_VERBS)}) under (?:the terms of )?(?:the |an? )?"
_NOTICE = "licensed under "
_GAP = r"[a-z0-9]+(?: [a-z0-9]+){0,24}?"


def _plain(sentence: str) -> str:
    """Lower case, with one blank for every run of other characters than ASCII letters and digits; gaps stay."""
    return " ... ".join(re.sub(r"[^a-z0-9]+", " ", part).strip() for part in sentence.lower().split("...")).strip()


def _any_of(sentences: list[str]) -> str:
    """Pattern of normalised sentences whose blanks may be line breaks; the longest one at a place counts."""
    return "|".join(sorted(sentences, key=len, reverse=True)).replace("...", _GAP).replace(" ", r"[ \n]")


def _marked(text: Column) -> Column:
    """Normalised text, with a line break, not a blank, wherever a sentence or line ends."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), _ENDS, "\n"), r"[^a-z0-9\n]+", " ")
    return F.trim(F.regexp_replace(words, r" ?\n[ \n]*", "\n"))


def find_licenses(
    documents: DataFrame,
    sentences: tuple[tuple[str, str], ...] = SENTENCES,
    rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
) -> DataFrame:
    """Licences that each text states: doc_id, sentence_ids, licenses (sorted, distinct) and unexplained.

    ``sentence_ids`` are the known sentences in the order of the text, and
    ``unexplained`` those that no rule used.  Case, punctuation and line breaks
    do not matter.  Null and empty texts have none.  One row per input row.
    """
    by_text = {_plain(text): name for name, text in sentences}
    gapped = {text: name for text, name in by_text.items() if "..." in text}
    notices = [text.removeprefix(_NOTICE) for text in by_text if text.startswith(_NOTICE)]
    whole = [text for text in by_text if not text.startswith(_NOTICE)]

    # A sentence may run over several lines, hold a colon or an abbreviation, and follow a list mark.
    # A notice may go on to say where the licence is to be read, or name another one.
    known = [rf"(?:{_any_of(whole)})(?=\n|\z)"] if whole else []
    if notices:
        opening = _OPENING.replace(" ", r"[ \n]")
        known.append(rf"{opening}(?:{_any_of(notices)})(?=\n|\z|[ \n](?:see|or|and|unless|which)[ \n])")
    found = F.regexp_extract_all(_marked(F.col("text")), F.lit(rf"(?:\A|\n)(?:[a-z0-9]{{1,2}} )?({'|'.join(known)})"), F.lit(1))
    names = F.create_map(*[F.lit(part) for pair in by_text.items() for part in pair])

    def identified(sentence: Column) -> Column:
        plain = F.regexp_replace(F.translate(sentence, "\n", " "), f"^{_OPENING}", _NOTICE)
        with_gaps = [F.when(plain.rlike(f"^(?:{text.replace('...', _GAP)})$"), F.lit(name)) for text, name in gapped.items()]
        return F.coalesce(F.try_element_at(names, plain), *with_gaps)

    # Only texts that hold the longest word of some known sentence can hold a known sentence.
    telling = {max(text.split(), key=len) for text in whole} | (set(_VERBS) if notices else set())
    worth_reading = reduce(or_, [F.contains(F.lower("text"), F.lit(word)) for word in sorted(telling)])
    ids = F.when(worth_reading, F.transform(found, identified)).otherwise(F.array().cast("array<string>"))
    state = F.struct(F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("licenses"))
    steps = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(parts) + " ").alias("ids")) for name, parts in rules])
    matched = F.aggregate(
        steps,
        state,
        lambda at, rule: F.when(
            F.contains(at["left"], rule["ids"]),
            F.struct(
                F.replace(at["left"], rule["ids"], F.lit(" | ")).alias("left"),
                F.array_append(at["licenses"], rule["name"]).alias("licenses"),
            ),
        ).otherwise(at),
    )
    return (
        documents.select("doc_id", ids.alias("sentence_ids"))
        .withColumn("matched", F.when(F.size("sentence_ids") > 0, matched))
        .select(
            "doc_id",
            "sentence_ids",
            F.coalesce(F.array_sort(F.array_distinct("matched.licenses")), F.array().cast("array<string>")).alias("licenses"),
            F.coalesce(F.filter(F.split("matched.left", " +"), lambda x: ~x.isin("", "|")), F.array().cast("array<string>")).alias("unexplained"),
        )
    )
