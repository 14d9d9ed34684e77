"""Licence scan on short files made up for the test, with the usual titles and headers of licences."""

from __future__ import annotations

from copyproof.llm.licenses import scan_licenses

FREE = """ * foo.c - made up for the test
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */
int main(void) {{ return 0; }}
"""
BSD = """Copyright (c) 2001 Some University.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright notice.
"""
THIRD = """
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
TITLE = """                    GNU {} PUBLIC LICENSE
                       Version {}

 Copyright (C) Free Software Foundation, Inc.

  13. Use with the GNU Affero General Public License.

 This refers to version 3 of the GNU General Public License and to other licenses of the GNU family, as said above.
"""


def test_stated_licenses(spark):
    texts = {
        "GPL-1.0": FREE.format(1), "GPL-2.0": FREE.format(2), "GPL-3.0": FREE.format(3), "GPL-2.0 ": TITLE.format("GENERAL", "2, June 1991"),
        "GPL-3.0 ": TITLE.format("GENERAL", "3, 29 June 2007"), "LGPL-2.0": TITLE.format("LIBRARY GENERAL", "2, June 1991"),
        "LGPL-2.1": TITLE.format("LESSER GENERAL", "2.1, February 1999"), "LGPL-3.0": TITLE.format("LESSER GENERAL", "3, 29 June 2007"),
        "BSD-2-Clause": BSD, "BSD-3-Clause": BSD + THIRD, "MPL-1.1": "MOZILLA PUBLIC LICENSE\n   Version 1.1\n\n1. Definitions.",
        "MPL-2.0": "Mozilla Public License Version 2.0\n=====\n\n1.12. Secondary License\n\nmeans the GNU General Public License, "
                   "Version 2.0, the GNU Lesser General Public License, Version 2.1, or any later versions of those licenses.",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nTHE LAWS OF MOST", "MIT": "// SPDX-License-Identifier: MIT\nx = 1",
        "Apache-2.0 OR MIT": "# SPDX-License-Identifier: Apache-2.0 OR MIT", "CC-BY-NC-4.0": "x\nLicensed under CC BY-NC 4.0.\nz",
        "LicenseRef-proprietary": "Some text.\nAll rights reserved.", "MIT ": "Words " * 3000 + "\nReleased under the MIT License.",
        "None": "GNU Free Documentation License\nVersion 1.2, November 2002", "None ": "Two: SPDX-License-Identifier: MIT\nSPDX-License-Identifier: ISC",
    }
    table = spark.createDataFrame([(k, v, 1, "c") for k, v in texts.items()], "path string, text string, notice int, license string")
    got = {r["path"]: str(r["license"]) for r in scan_licenses(table).collect()}
    assert got == {k: k.strip() for k in texts}
    assert scan_licenses(table.limit(0)).count() == 0


def test_inherited_licenses(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("c/y.py", "x\nLicensed under CC BY-NC 4.0.\nz"),
             ("d.py", None), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."), (None, "x"), ("a/z", ""), ("a/z", "")]
    table = spark.createDataFrame([(*f, f[0] == "c/y.py") for f in files], "path string, text string, speaks boolean")
    got = {r["path"]: (r["license"], r["inherited"], r["origin"]) for r in scan_licenses(table).collect()}
    assert got == {"a/LICENSE": ("MIT", None, None), "a/b/LICENSE": ("Apache-2.0", None, None), "a/z": (None, "MIT", "a/LICENSE"),
                   "a/b/x.py": (None, "Apache-2.0", "a/b/LICENSE"), "c/y.py": ("CC-BY-NC-4.0", None, None), "d.py": (None, None, None)}
    marked = spark.createDataFrame([("c/z.py", "code", False), ("c/y.py", "Released under the MIT License.", True)], table.schema)
    assert {r["path"]: r["inherited"] for r in scan_licenses(marked, licence_file_column="speaks").collect()} == {"c/z.py": "MIT", "c/y.py": None}
