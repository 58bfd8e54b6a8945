"""Licence notice templates used by the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its label. Double braces mark key phrases, which must match verbatim.

    Every template has at least one key phrase. For ``base`` templates, match counts and positions are also reported.
    """

    label: str
    text: str
    base: bool = False


# The most common licence declarations.
BASE_STATEMENTS = (
    Template("mit", "{{under the MIT License}}", base=True),
    Template("apache-2", "{{Apache License, Version 2}}", base=True),
    Template("cc-by-nc", "{{CC BY-NC}}", base=True),
)

# The opening text of each licence's standard notice, and its common names.
STANDARD_NOTICES = (
    Template(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), {{to deal in the Software without restriction}}, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.{{apache.org/licenses/LICENSE-2.0}}",
    ),
    Template(
        "bsd",
        "{{Redistribution and use in source and binary forms}}, with or without modification, {{are permitted}} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee is hereby granted}}, provided that the above copyright notice",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}. If a copy of the MPL",
    ),
    Template("mpl-2", "{{Mozilla Public License, version 2}}"),
    *(
        template
        for label, name, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        )
        for template in (
            Template(label, "{{" + f"{name}, version {version}" + "}}"),
            Template(
                label,
                "you can redistribute it and/or modify it under the terms of the {{"
                + name
                + "}} as published by "
                "the Free Software Foundation, either {{version "
                + version
                + " of the License}}",
            ),
        )
    ),
    Template(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
    Template("cc0", "{{CC0 1.0}}"),
    Template("cc-by", "{{CC BY 4.0}}"),
    Template("cc-by", "{{Creative Commons Attribution 4.0}}"),
    Template("cc-by-sa", "{{CC BY-SA}}"),
    Template("cc-by-sa", "{{Creative Commons Attribution-ShareAlike}}"),
    Template("cc-by-nd", "{{CC BY-ND}}"),
    Template("cc-by-nd", "{{Creative Commons Attribution-NoDerivatives}}"),
    Template("cc-by-nc", "{{Creative Commons Attribution-NonCommercial}}"),
    Template("all-rights-reserved", "{{All rights reserved}}"),
)

TEMPLATES = BASE_STATEMENTS + STANDARD_NOTICES
