"""Reference text for common licences, keyed by SPDX identifier: titles, headers and opening clauses."""

RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""


def _gnu_templates(
    name: str, version: str, date: str, abbreviation: str
) -> tuple[str, ...]:
    return (
        f"GNU {name} Public License, Version {version}, {date}",
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"Released under the {abbreviation}v{version} license.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU {name} Public License as published by the Free Software Foundation, either
        version {version} of the License, or (at your option) any later version.""",
    )


def _creative_commons_templates(name: str, abbreviation: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {abbreviation} 4.0.",
        f"Creative Commons {name} 4.0 International Public License",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


TEMPLATES = {
    "AGPL-3.0": _gnu_templates("Affero General", "3", "19 November 2007", "AGPL"),
    "Apache-2.0": (
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        _BSD_TERMS + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    "CC-BY-4.0": _creative_commons_templates("Attribution", "BY"),
    "CC-BY-NC-4.0": _creative_commons_templates("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA-4.0": _creative_commons_templates("Attribution-ShareAlike", "BY-SA"),
    "CC0-1.0": ("CC0 1.0 Universal", "Dedicated to the public domain under CC0 1.0."),
    "GPL-2.0": _gnu_templates("General", "2", "June 1991", "GPL"),
    "GPL-3.0": _gnu_templates("General", "3", "29 June 2007", "GPL"),
    "ISC": (
        "Released under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "LGPL-2.1": _gnu_templates("Lesser General", "2.1", "February 1999", "LGPL"),
    "LGPL-3.0": _gnu_templates("Lesser General", "3", "29 June 2007", "LGPL"),
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    RESERVED: ("All rights reserved.",),
}
