"""Search patterns for the license scan, as `(label, text)` pairs."""

# Names of four common licenses.
BASE_PHRASES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

# Additional license names, SPDX identifiers and standard license notices.
LICENSE_NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("mpl", "Mozilla Public License"),
    ("bsd", "BSD License"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0 Universal"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright notice",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
)
