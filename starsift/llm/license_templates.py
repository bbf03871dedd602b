"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license.

    A template without key phrases must match word for word. A template with key phrases allows
    fuzzy matches, as long as every phrase appears near its expected position.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of the three most common license families.
FAMILY_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Official names of specific licenses and versions.
VERSION_TEMPLATES = (
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by-4.0", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa-4.0", "CC BY-SA 4.0"),
    LicenseTemplate("cc-by-nd-4.0", "CC BY-ND 4.0"),
    LicenseTemplate("cc-by-nc-4.0", "CC BY-NC 4.0"),
    LicenseTemplate("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
    LicenseTemplate("cc-by-nc-nd-4.0", "CC BY-NC-ND 4.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Opening words of the standard notices that these licenses ask authors to include.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        ("apache", "2.0", "except in compliance"),
    ),
    LicenseTemplate(
        "gpl",
        "free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        ("redistribute it and/or modify", "GNU General Public"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("permission to use", "with or without fee"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_TEMPLATES + VERSION_TEMPLATES + NOTICE_TEMPLATES
