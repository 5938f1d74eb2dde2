"""Text templates for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence label and one variant of its text. Square brackets mark required key phrases."""

    label: str
    text: str


# Unversioned names of four licence families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "[GNU General Public License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("mit", "[MIT License]"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the [GNU {} "
    "Public License] as published by the Free Software Foundation, either [version {}] of the "
    "License"
)

# Excerpts from standard licence notices, and their common short forms.
NOTICES = (
    LicenseTemplate("gpl-2.0", _GNU_NOTICE.format("General", "2")),
    LicenseTemplate("gpl-2.0", "[GNU General Public License, version 2]"),
    LicenseTemplate("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenseTemplate("gpl-3.0", _GNU_NOTICE.format("General", "3")),
    LicenseTemplate("gpl-3.0", "[GNU General Public License, version 3]"),
    LicenseTemplate("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenseTemplate("lgpl", "[GNU Lesser General Public License]"),
    LicenseTemplate("lgpl-2.1", _GNU_NOTICE.format("Lesser General", "2.1")),
    LicenseTemplate("agpl", "[GNU Affero General Public License]"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[apache.org/licenses/LICENSE-2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use] in source and binary forms, with or without modification, [are "
        "permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use], copy, modify, and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
    LicenseTemplate("cc-by", "[Creative Commons Attribution]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = FAMILY_NAMES + NOTICES
