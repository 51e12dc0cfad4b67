"""Default templates for the licence scanner."""

# Short phrases, keyed by label, that are reported wherever they occur.
BASE_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Text from common public licences and their notices. Square brackets mark required key phrases.
NOTICES = (
    ("agpl", "under the terms of the GNU [Affero General Public License]"),
    ("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("apache-2.0", "[Apache License 2.0]"),
    ("apache-2.0", "SPDX-License-Identifier: [Apache-2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    ("cc-by-nc", "[CC BY-NC] 4.0"),
    ("cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"),
    ("cc-by-nc-nd", "[CC BY-NC-ND] 4.0"),
    ("cc-by-nc-sa", "[CC BY-NC-SA] 4.0"),
    ("cc-by-nd", "[CC BY-ND] 4.0"),
    ("cc-by-sa", "[CC BY-SA] 4.0"),
    ("cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"),
    ("cc0-1.0", "[CC0 1.0] Universal"),
    ("gpl-2.0", "under the [GNU General Public License, version 2]"),
    (
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    ("gpl-3.0", "under the [GNU General Public License, version 3]"),
    (
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    ("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    ("mit", "Released under the [MIT License]"),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
