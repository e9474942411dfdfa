import textwrap

from wattline.llm.license_scan import FULL_TEXTS, scan_licenses, template_table

FILES = [
    ("LICENSE", "Released under the MIT License."),
    ("src/a.py", "code\nLicensed under the Apache License, Version 2.0.\nmore code"),
    ("src/b.py", "no notice here, only a driving licence of someone"),
    ("src/b.py", "no notice here, only a driving licence of someone"),
    ("vendor/lib/COPYING", "# Foo\nThis work is licensed under the GNU General Public License, version 3."),
    ("vendor/lib/deep/er/c.c", "int main;"),
    ("vendor/other.c", None),
    ("vendor/names.txt", "License " + "a.b-" * 100_000),
    ("vendor/long.txt", "words " * 30_000 + "\nLicensed under CC BY-NC 4.0.\n" + "words " * 30_000),
    (None, "Released under the MIT License."),
]


def run(spark, rows):
    files = spark.createDataFrame([(p, t, "x") for p, t in rows], "path string, text string, license string")
    found = scan_licenses(files.select("path", "text"), template_table(spark)).collect()
    return sorted((r["path"] or "", r["license"], r["origin"], r["from_path"]) for r in found)


def test_notices_and_inheritance(spark):
    assert run(spark, FILES) == [
        ("", None, None, None),
        ("LICENSE", "MIT", "notice", "LICENSE"),
        ("src/a.py", "Apache-2.0", "notice", "src/a.py"),
        ("src/b.py", "MIT", "inherited", "LICENSE"),
        ("src/b.py", "MIT", "inherited", "LICENSE"),
        ("vendor/lib/COPYING", "GPL-3.0", "notice", "vendor/lib/COPYING"),
        ("vendor/lib/deep/er/c.c", "GPL-3.0", "inherited", "vendor/lib/COPYING"),
        ("vendor/long.txt", "CC-BY-NC-4.0", "notice", "vendor/long.txt"),
        ("vendor/names.txt", "MIT", "inherited", "LICENSE"),
        ("vendor/other.c", "MIT", "inherited", "LICENSE"),
    ]


def test_without_license_files_or_rows(spark):
    assert run(spark, FILES[2:3]) == [("src/b.py", None, None, None)]
    assert run(spark, []) == []


def test_full_license_texts_are_told_apart_and_inherited(spark):
    texts = {file.stem: file.read_text("utf-8") for file in FULL_TEXTS.glob("*.txt")}
    assert {"GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-1.1", "MPL-2.0", "CC0-1.0"} <= set(texts)
    files = []
    for name, text in texts.items():
        # Wrapped anew and under a line of its own, as projects ship them.
        paragraphs = [textwrap.fill(" ".join(part.split()), 60) for part in text.split("\n\n")]
        files += [(f"{name}/COPYING", "Copyright 2020 Some Project\n\n" + "\n\n".join(paragraphs)), (f"{name}/src/a.c", "int a;")]
    found = {path: license for path, license, _, _ in run(spark, files)}
    assert found == {path: path.split("/")[0] for path, _ in files}


GPL = """foo.c - does things
Copyright (C) 2020 Someone

This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
APACHE = """Copyright 2020 Someone

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""


def test_wrapped_headers_and_tags(spark):
    commented = lambda text, mark: "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))
    bsd = {name: (FULL_TEXTS / f"{name}.txt").read_text("utf-8") for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC")}
    cases = [
        ("MIT", "// SPDX-License-Identifier: MIT\nint a;"),
        ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */\nint a;"),
        ("GPL-2.0 WITH Linux-syscall-note", "# SPDX-License-Identifier: GPL-2.0-or-later WITH Linux-syscall-note\n"),
        ("MIT", "A module (SPDX-License-Identifier: MIT) for things."),
        ("(MIT OR Apache-2.0)", "# SPDX-License-Identifier: (MIT OR Apache-2.0)\n"),
        (None, "# SPDX-License-Identifier: NONE\n"),
        ("GPL-3.0", commented(GPL.format(":", ",", 3), "#") + "\n\nimport os\n"),
        ("GPL-2.0", "/*\n" + commented(GPL.format(";", ";", 2), " *") + "\n */\nint a;"),
        ("GPL-2.0", GPL.format(";", ";", 2) + "\n\nPlain words."),
        ("Apache-2.0", "/*\n" + APACHE + "\n*/\nint a;"),
        ("Apache-2.0", commented(APACHE, "#") + "\nimport os\n"),
        *[(name, commented(text, "//") + "\nint a;") for name, text in bsd.items()],
        (None, "# Copyright 2020 Someone. All rights reserved.\nimport os\n"),
        (None, "# word\n" * 300_000 + "copyright"),
    ]
    found = {path: license for path, license, _, _ in run(spark, [(f"{i:02}.c", text) for i, (_, text) in enumerate(cases)])}
    assert found == {f"{i:02}.c": license for i, (license, _) in enumerate(cases)}
