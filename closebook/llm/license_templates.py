"""Licence notice templates. Double braces mark the key phrases that a match must contain."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice template with at least one key phrase."""

    label: str
    text: str


# Phrases that identify a licence on their own.
BASE_PHRASES = (
    LicenseTemplate("mit", "{{under the MIT license}}"),
    LicenseTemplate("apache-2", "{{Apache License, Version 2}}"),
    LicenseTemplate("cc-by-nc", "{{CC BY-NC}}"),
)

# GNU licences as (label, name, version).
_GNU_LICENCES = (
    ("gpl-2", "GNU General Public License", "version 2"),
    ("gpl-3", "GNU General Public License", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "version 3"),
    ("agpl-3", "GNU Affero General Public License", "version 3"),
)
_GNU_WORDINGS = (
    "under the {{%s, %s}}",
    "under the terms of the {{%s}} as published by the Free Software Foundation, either {{%s}} of the License",
)

# SPDX identifiers of the licences below, keyed by label.
_SPDX_IDS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_ATTRIBUTION_WORDINGS = ("{{CC BY %s}}", "{{Creative Commons Attribution %s}} License")

# The opening words of well-known public licences and their standard notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {{without restriction}}",
    ),
    LicenseTemplate("apache-2", "{{Apache License 2.0}}"),
    LicenseTemplate(
        "apache-2",
        "a copy of the License at http://www.{{apache.org/licenses/LICENSE-2.0}}",
    ),
    LicenseTemplate(
        "bsd",
        "{{Redistribution and use in source and binary forms}}, with or without modification, {{are permitted}} "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee}} is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {{Mozilla Public License}}, v. {{2.0}}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
    LicenseTemplate("cc0", "{{CC0 1.0}} Universal"),
    *(
        LicenseTemplate("cc-by", text % version)
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in _ATTRIBUTION_WORDINGS
    ),
    LicenseTemplate("cc-by-nd", "{{CC BY-ND}}"),
    LicenseTemplate(
        "cc-by-nd", "{{Creative Commons Attribution-NoDerivatives}} License"
    ),
    LicenseTemplate("cc-by-nd", "{{Creative Commons Attribution-NoDerivs}} License"),
    LicenseTemplate("cc-by-sa", "{{CC BY-SA}}"),
    LicenseTemplate("cc-by-sa", "{{Creative Commons Attribution-ShareAlike}} License"),
    LicenseTemplate(
        "cc-by-nc", "{{Creative Commons Attribution-NonCommercial}} License"
    ),
    LicenseTemplate("all-rights-reserved", "{{All rights reserved}}"),
    *(
        LicenseTemplate(label, text % (name, version))
        for label, name, version in _GNU_LICENCES
        for text in _GNU_WORDINGS
    ),
    *(
        LicenseTemplate(label, "{{SPDX-License-Identifier: %s}}" % identifier)
        for label, identifier in _SPDX_IDS.items()
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
