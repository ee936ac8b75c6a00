"""Licence names, notice templates and hard negatives for training the licence classifier."""

ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Names and abbreviations of each licence family.
LICENSE_NAMES = {
    "mit": ("MIT", "Expat"),
    "apache": ("Apache", "Apache Software"),
    "bsd": (
        "BSD",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD",
        "BSD-style",
    ),
    "gpl": ("GPL", "GNU GPL", "GPLv2", "GPLv3", "GNU General Public"),
    "lgpl": (
        "LGPL",
        "GNU LGPL",
        "LGPLv2",
        "LGPLv3",
        "GNU Lesser General Public",
        "GNU Library General Public",
    ),
    "agpl": ("AGPL", "GNU AGPL", "AGPLv3", "GNU Affero General Public"),
    "gfdl": ("GFDL", "GNU FDL", "GNU Free Documentation"),
    "mpl": ("MPL", "Mozilla Public"),
    "cc-by": ("CC BY", "Creative Commons Attribution"),
    "cc-by-sa": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Common sentence templates that name a licence, and the versions that may follow the name.
NAME_TEMPLATES = (
    "{name} License {version}",
    "License: {name} {version}",
    "SPDX-License-Identifier: {name} {version}",
    "Licensed under {name} {version}",
    "Licensed under the {name} License {version}",
    "Released under the {name} {version}",
    "Distributed under the terms of the {name} {version} license",
    "Text is available under a {name} {version} license",
    "This work is licensed under a {name} {version} International License",
    "This project is {name} licensed",
    "This file is subject to the terms and conditions of the {name} License {version}",
    "Use of this source code is governed by a {name} license that can be found in the LICENSE file",
    "You should have received a copy of the {name} License along with this program",
    "This library is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} License as published by the Free Software Foundation {version}",
)
VERSIONS = (
    "",
    "",
    "1.0",
    "2.0",
    "2.1",
    "3.0",
    "4.0",
    "v3",
    "Version 2.0",
    "version 3 or later",
)

# Standard notices that do not follow a name template.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "apache": (
        "Licensed to the Apache Software Foundation under one or more contributor license "
        "agreements",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "public-domain": (
        "This work is dedicated to the public domain",
        "CC0 1.0 Universal",
        "This is free and unencumbered software released into the public domain",
    ),
    ALL_RIGHTS_RESERVED: (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Synthetic names for licences outside the known families.
OTHER_NAMES = (
    "Example",
    "Example Vendor",
    "Example Public",
    "Example Free Public",
    "Example Software",
    "Example Software Foundation",
    "Example Documentation",
    "Example Commons",
    "Example-style",
    "",
)

# Synthetic sentences that share words with the notices but do not indicate any known family.
HARD_NEGATIVES = (
    "The prisoner was released under the terms of the agreement",
    "She studied at MIT and lost her driving license",
    "The Apache web server is running version 2.4",
    "This product is licensed under a commercial agreement",
    "The museum is open to the general public free of charge",
    "All seats are reserved, and passengers have rights",
    "The GNU compiler builds this program from source code",
    "The domain name is public, and this work is dedicated to my parents",
    "The House of Commons debated creative industries",
    "BSD and Mozilla both released a new version of the software",
    "Send a copy by mail with the manager in CC",
    "Permission to use this software is granted to any person with a ticket",
)
