"""Published texts and standard notices of common licenses, in SPDX template markup.

Labels are lowercase SPDX identifiers. Matching ignores punctuation and ASCII case.
"""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


_NAME = '<<var;name="name";match=".+">>'
_LICENSE = _one_of("License", "Licence")
_UNDER = f"under the {_optional('terms of the')}"


def _version(version: str) -> str:
    """Build markup that matches version strings such as "version 3", "v3", "3.0" or "v. 2.1"."""
    major, minor = version.split(".")
    major_pattern = _one_of(f"version {major}", f"v {major}", f"v{major}", major)
    return f"{major_pattern} {_optional(minor) if minor == '0' else minor}"


_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of {_NAME} (the
    "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions:

    The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the Software.

    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
    FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.

    THE SOFTWARE IS PROVIDED "AS IS" AND {_NAME} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN
    NO EVENT SHALL {_NAME} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
    ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:

    {_optional("1.")} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.

    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""

_BSD_ENDORSEMENT = f"""
    {_optional("3.")} Neither the name of {_NAME} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_NAME} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
    BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_NOTICE = f"""
    {_UNDER} Apache {_optional("Software")} {_optional(_LICENSE)}, {_version("2.0")}
    <<beginOptional>>
    (the "License"); you may not use this file except in compliance with the License.
    <<endOptional>>
"""

_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

# GNU licenses as (label, name, versions).
_GNU = (
    ("gpl", "General Public License", ("2.0", "3.0")),
    ("lgpl", "Lesser General Public License", ("2.1", "3.0")),
    ("agpl", "Affero General Public License", ("3.0",)),
)
_PUBLISHED_BY = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)

# Creative Commons license elements, their combinations, and versions.
_CC_ELEMENTS = {
    "by": "Attribution",
    "nc": _one_of("NonCommercial", "Non-Commercial"),
    "nd": _one_of("NoDerivatives", "No Derivatives", "NoDerivs"),
    "sa": _one_of("ShareAlike", "Share Alike"),
}
_CC_KINDS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _gnu_notice(label: str, name: str, version: str) -> str:
    return f"{_UNDER} GNU {_one_of(name, label)} {_PUBLISHED_BY} {_version(version)}"


def _creative_commons_names(kind: str) -> tuple[str, str]:
    elements = " ".join(_CC_ELEMENTS[element] for element in kind.split("-"))
    return f"CC {kind}", f"Creative Commons {elements} {_optional(_LICENSE)}"


TEMPLATES: tuple[tuple[str, str], ...] = (
    ("mit", _MIT),
    ("mit", f"{_UNDER} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("isc", f"{_UNDER} ISC {_LICENSE}"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-2-clause", f"{_UNDER} {_one_of('BSD 2-Clause', '2-Clause BSD')}"),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("bsd-3-clause", f"{_UNDER} {_one_of('BSD 3-Clause', '3-Clause BSD')}"),
    ("apache-2.0", _APACHE_NOTICE),
    ("mpl-2.0", f"Mozilla Public License, {_version('2.0')}"),
    ("unlicense", _UNLICENSE_NOTICE),
    ("cc0-1.0", f"CC0 1.0 {_optional('Universal')}"),
    *(
        (f"{label}-{version}", _gnu_notice(label, name, version))
        for label, name, versions in _GNU
        for version in versions
    ),
    *(
        (f"cc-{kind}-{version}", f"{name} {version}")
        for kind in _CC_KINDS
        for name in _creative_commons_names(kind)
        for version in _CC_VERSIONS
    ),
)
