"""Reference data for licence detection: licence names and standard notice texts."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice. Related licences have similar `text`, so a match requires all `keywords`."""

    label: str
    keywords: str
    text: str


# Maps explicit licence names to their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Template for the grant statement recommended by each GNU licence.
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation"
)

# One-line licence statements and the opening text of each licence's standard notice.
NOTICES = (
    Notice("agpl", "affero", "under the GNU Affero General Public License"),
    Notice("agpl", "affero", _GNU_GRANT.format("Affero General")),
    Notice("all-rights-reserved", "reserved", "All rights reserved."),
    Notice("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    Notice(
        "bsd",
        "redistribution binary",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Notice(
        "cc-by", "attribution", "licensed under a Creative Commons Attribution License"
    ),
    Notice("cc-by", "cc by", "Licensed under CC BY 4.0"),
    Notice("cc-by-nc", "cc nc", "Licensed under CC BY-NC"),
    Notice("cc-by-nc", "noncommercial", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-nd", "noderivatives", "Creative Commons Attribution-NoDerivatives"),
    Notice("cc-by-sa", "sharealike", "Creative Commons Attribution-ShareAlike"),
    Notice("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Notice(
        "gfdl", "documentation", "under the terms of the GNU Free Documentation License"
    ),
    Notice(
        "gpl",
        "gnu general",
        "This work is licensed under the GNU General Public License",
    ),
    Notice("gpl", "gnu general", _GNU_GRANT.format("General")),
    Notice(
        "isc",
        "purpose fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Notice("lgpl", "lesser", "under the GNU Lesser General Public License"),
    Notice("lgpl", "lesser", _GNU_GRANT.format("Lesser General")),
    Notice("mit", "mit released", "Released under the MIT License"),
    Notice(
        "mit",
        "charge restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    Notice(
        "mpl",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Notice(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
)
