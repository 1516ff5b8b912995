"""Templates for common license notices."""

# Maps each SPDX identifier to short license statements and distinctive excerpts from its standard notice.
# "Proprietary" represents a plain "all rights reserved" statement.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "under the Apache License 2.0",
        "under the Apache 2.0 license",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        "under the BSD 2-Clause License",
        "under the Simplified BSD License",
    ),
    "BSD-3-Clause": (
        "under the BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "LGPL-2.1": (
        "GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
        "License",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
        "License",
    ),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Proprietary": ("All rights reserved",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
