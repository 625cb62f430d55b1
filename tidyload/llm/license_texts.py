"""Names and standard notices of common licenses, as officially published."""

# Creative Commons license element abbreviations and their full names.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")

_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""

_OTHER_TEMPLATES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "under the Apache 2.0 license",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD_TWO_CLAUSES),
    "BSD-3-Clause": ("BSD 3-Clause License", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    "ISC": (
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "MIT": (
        "under the MIT License",
        "terms of the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}


def get_standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (SPDX license identifier, notice text) pairs."""
    texts_by_license = dict(_OTHER_TEMPLATES)
    for spdx_id, format_args in _GNU_LICENSES.items():
        formats = (
            "GNU {} Public License, version {}",
            "GNU {} Public License v{}",
            _GNU_NOTICE,
        )
        texts_by_license[spdx_id] = tuple(fmt.format(*format_args) for fmt in formats)
    for code in _CC_CODES:
        full_name = "-".join(_CC_TERMS[part] for part in code.split("-"))
        for version in _CC_VERSIONS:
            names = (f"CC {code} {version}", f"Creative Commons {full_name} {version}")
            texts_by_license[f"CC-{code}-{version}"] = names
    templates = [
        (spdx_id, text)
        for spdx_id, texts in texts_by_license.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
    return [*templates, ("LicenseRef-All-Rights-Reserved", "All rights reserved")]
