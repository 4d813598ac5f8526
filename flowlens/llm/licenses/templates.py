"""Default phrases and templates for license detection."""

# Phrases that name a license, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard notices for each license and, where available, a distinctive passage from its text.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "all-rights-reserved": ["All rights reserved"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ],
    "bsd": [
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    ],
    "cc-by": ["Licensed under CC BY", "Creative Commons Attribution"],
    "cc-by-nc": [
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal", "SPDX-License-Identifier: CC0"],
    "gpl": [
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    ],
    "isc": [
        "SPDX-License-Identifier: ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": [
        "Licensed under the MIT License",
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    "mpl": [
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one""",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
