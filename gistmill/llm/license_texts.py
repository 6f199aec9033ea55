"""License notice templates used to train the classifier and to confirm its predictions."""

# Format strings for short notices; the placeholder takes a license name.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Content is available under {}.",
)

# Common license names by family.
LICENSE_NAMES = {
    "AGPL": ("GNU Affero General Public License, version 3", "AGPL license", "AGPLv3"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache 2.0 license",
        "Apache Software License",
    ),
    "BSD": ("BSD License", "BSD 2-Clause License", "3-clause BSD license"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0 license",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0 license",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0 license",
        "Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0 license",
        "Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    "EPL": ("Eclipse Public License 2.0", "Eclipse Public License v1.0", "EPL license"),
    "GFDL": ("GNU Free Documentation License, Version 1.3", "GFDL"),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License v2",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("ISC License",),
    "LGPL": (
        "GNU Lesser General Public License, version 3",
        "GNU Library General Public License",
        "GNU LGPL",
    ),
    "MIT": ("MIT License", "MIT licence", "Expat License"),
    "MPL": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0 license",
        "Unlicense",
    ),
}

# SPDX identifiers by family.
SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "EPL": ("EPL-2.0",),
    "GFDL": ("GFDL-1.3-or-later",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_NOTICE_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public"
    " License as published by the Free Software Foundation."
)

# Opening text of the standard notices that the licenses require.
STANDARD_NOTICES = {
    "AGPL": (_GNU_NOTICE_TEMPLATE.format("Affero General"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
        " Documentation License.",
    ),
    "GPL": (_GNU_NOTICE_TEMPLATE.format("General"),),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted.",
    ),
    "LGPL": (_GNU_NOTICE_TEMPLATE.format("Lesser General"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Synthetic negative examples that share vocabulary with license notices.
HARD_NEGATIVES = (
    "She was licensed to practise medicine under the old rules.",
    "His driving license was suspended for 3 months.",
    "The prisoner was released under the terms of the amnesty.",
    "The building is open to the general public, free of charge.",
    "Version 2.0 of the software was released in March.",
    "They studied at MIT and later worked on the Apache web server.",
    "All seats in the front row are reserved.",
    "Human rights belong to all people.",
    "The GNU compiler and the Mozilla browser are available for BSD systems.",
    "The eclipse drew a large public to the commons.",
    "This work is creative, and its content is distributed over 4 chapters.",
    "Permission was granted to use the library for any meeting.",
    "Der Zug fährt mit Verspätung, und wir fahren mit.",
    "The domain was registered by the publisher of this document.",
)


def templates() -> list[tuple[str, str]]:
    """Return all built-in notices as ``(family, text)`` pairs."""
    short_notices = [
        (family, template.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for template in NOTICE_TEMPLATES
    ]
    spdx_tags = [
        (family, f"SPDX-License-Identifier: {name}")
        for family, names in SPDX_IDENTIFIERS.items()
        for name in names
    ]
    return [
        *short_notices,
        *spdx_tags,
        *(
            (family, text)
            for family, texts in STANDARD_NOTICES.items()
            for text in texts
        ),
    ]
