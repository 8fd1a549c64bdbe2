"""Recognises licences in documents by their sentences.

Sentences are normalised and looked up among known licence sentences. The identifiers found in
a document, in order, are then matched against rules: a licence is an ordered run of identifiers.
Everything runs as column expressions on one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifier of each known sentence. Copyright lines vary and are not part of any rule.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-short": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-disclaimer": "This software is provided by the copyright holders and contributors \"as is\" and any express or "
    "implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl-free": "This library is free software",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
    "by the Free Software Foundation",
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
    "published by the Free Software Foundation",
    "gpl2-later": "either version 2 of the License, or (at your option) any later version",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation",
    "lgpl21-later": "either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
}

# Every known sentence holds one of these, so other sentences are not looked at.
KEYWORDS = ("licens", "permission", "permitted", "free software", "in compliance with", "redistribution", "software is provided")

# Licence and the identifiers that must follow each other, other sentences aside.
RULES = (
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-notice", "apache-compliance")),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-disclaimer")),
    ("GPL-2.0-only", ("gpl-free", "gpl2-only")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl2-terms", "gpl2-later")),
    ("LGPL-2.1-or-later", ("lgpl-free", "lgpl-terms", "lgpl21-later")),
    ("LGPL-3.0-or-later", ("gpl-free", "lgpl3-terms")),
    ("LGPL-3.0-or-later", ("lgpl-free", "lgpl3-terms")),
    ("AGPL-3.0-or-later", ("gpl-free", "agpl3-terms")),
    ("GPL-3.0", ("gpl3-short",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-terms")),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
)


def normal_sentence(sentence: Column) -> Column:
    """Lower case, letters and digits only, single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _plain(sentence: str) -> str:
    return " ".join("".join(c if c.isalnum() else " " for c in sentence.lower()).split())


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, licences, sentences) for every row.

    ``sentences`` lists the identifiers of known licence sentences in their order in the text, repeats included;
    ``licences`` the distinct licences whose rule fits. A sentence ends at white space after ``.``, ``;`` or ``:`` (but
    not inside ``v. 2.0``) or at a blank line. Texts may be wrapped at single line feeds or hold a notice on a line of
    its own, so each is read both with its lines joined and line by line. Rules may fit either reading; sentences
    that only the second finds come last. Both lists are empty for null and empty texts.
    """
    known = F.create_map(*(F.lit(x) for name, text in SENTENCES.items() for x in (_plain(text), name)))
    keyword = "(?i)" + "|".join(KEYWORDS)

    def identifiers(text: Column, ends: str) -> Column:
        told = F.filter(F.split(text, ends), lambda s: s.rlike(keyword))
        return F.filter(F.transform(told, lambda s: F.element_at(known, normal_sentence(s))), lambda x: x.isNotNull())

    def licences(sentences: str) -> list[Column]:
        sequence = F.concat(F.lit(" "), F.array_join(sentences, " "), F.lit(" "))
        return [F.when(sequence.contains(" " + " ".join(ids) + " "), F.lit(name)) for name, ids in RULES]

    text = F.when(F.col(text_column).rlike(keyword), F.col(text_column)).otherwise(F.lit(""))
    stop = r"(?<=[.;:])(?<! v\.)\s+"
    read = docs.select(
        F.col(id_column),
        identifiers(text, stop + r"|\r?\n\s*\n").alias("joined"),
        identifiers(text, stop + r"|[\r\n]+").alias("by_line"),
    )
    return read.select(
        id_column,
        F.array_distinct(F.array_compact(F.array(*licences("joined"), *licences("by_line")))).alias("licences"),
        F.concat("joined", F.filter("by_line", lambda s: ~F.array_contains("joined", s))).alias("sentences"),
    )
