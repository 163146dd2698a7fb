"""Default templates for the licence scan."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labelled licence text. A passage matches if it needs at most ``1 - similarity`` edits per template word."""

    name: str
    label: str
    text: str
    similarity: float = 0.8


# Names of the most common licences. These require an exact match.
LICENSE_NAMES = (
    LicenseTemplate("gpl name", "gpl", "GNU General Public License", 1),
    LicenseTemplate("apache name", "apache", "Apache License", 1),
    LicenseTemplate("cc-by name", "cc-by", "CC BY", 1),
    LicenseTemplate("mit name", "mit", "MIT License", 1),
)

# Short markers for other licences and usage restrictions. These also require an exact match.
LICENSE_MARKERS = (
    LicenseTemplate("agpl name", "agpl", "GNU Affero General Public License", 1),
    LicenseTemplate("lgpl name", "lgpl", "GNU Lesser General Public License", 1),
    LicenseTemplate("gfdl name", "gfdl", "GNU Free Documentation License", 1),
    LicenseTemplate("mpl name", "mpl", "Mozilla Public License", 1),
    LicenseTemplate("cc-by-nc name", "cc-by-nc", "CC BY-NC", 1),
    LicenseTemplate("cc-by-nd name", "cc-by-nd", "CC BY-ND", 1),
    LicenseTemplate("cc-by-sa name", "cc-by-sa", "CC BY-SA", 1),
    LicenseTemplate("reserved rights", "all-rights-reserved", "All rights reserved", 1),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {}
    as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version."""

# The standard notice that each licence asks covered works to include. Names, versions and URLs vary in practice.
LICENSE_NOTICES = (
    LicenseTemplate(
        "gpl notice", "gpl", _GNU_NOTICE.format("GNU General Public License")
    ),
    LicenseTemplate(
        "agpl notice", "agpl", _GNU_NOTICE.format("GNU Affero General Public License")
    ),
    LicenseTemplate(
        "lgpl notice", "lgpl", _GNU_NOTICE.format("GNU Lesser General Public License")
    ),
    LicenseTemplate(
        "apache notice",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "mit notice",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
    ),
    LicenseTemplate(
        "cc-by notice",
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    LicenseTemplate(
        "cc0 notice",
        "cc0",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights
        to this work.""",
    ),
)

TEMPLATES = (*LICENSE_NAMES, *LICENSE_MARKERS, *LICENSE_NOTICES)
