"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license name or notice. ``min_score`` is the minimum word-level edit similarity for a passage to match."""

    label: str
    text: str
    min_score: float = 1.0


# The names of the four most common license families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# The names of other licenses and of specific license versions.
OTHER_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("bsd-2-clause", "BSD 2-Clause"),
    LicenseTemplate("bsd-3-clause", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# Standard license notices and grants. These use fuzzy matching because authors often reflow and adapt them.
_NOTICE_TEXTS = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}
NOTICES = tuple(
    LicenseTemplate(label, text, min_score=0.75)
    for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
