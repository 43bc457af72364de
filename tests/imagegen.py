"""Small image files built in memory for tests: PNGs of a given size and colour type, and damaged variants.

All bytes here are made up for the tests, including the truncated PNG, the HTML error page and the WebP stub.
"""

from __future__ import annotations

import struct
import zlib

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPES = {"gray": (0, 1), "rgb": (2, 3), "rgba": (6, 4)}


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def png(width: int, height: int, kind: str = "rgb") -> bytes:
    colour, samples = COLOUR_TYPES[kind]
    row = b"\x00" + bytes((x * 7) % 256 for x in range(width * samples))
    pixels = zlib.compress(row * height)
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", pixels) + _chunk(b"IEND", b"")


def truncated(data: bytes) -> bytes:
    return data[: len(data) // 2]


HTML_PAGE = b"<!DOCTYPE html><html><body>Not found</body></html>"
WEBP_STUB = b"RIFF$\x00\x00\x00WEBPVP8 " + b"\x00" * 24


def gif(width: int, height: int) -> bytes:
    """A minimal GIF89a: header, screen size, one empty image block and the trailer."""
    screen = struct.pack("<HHBBB", width, height, 0, 0, 0)
    image = b"\x2c" + struct.pack("<HHHHB", 0, 0, width, height, 0) + b"\x02\x02\x44\x01\x00"
    return b"GIF89a" + screen + image + b"\x3b"


def bmp(width: int, height: int, bits: int = 24) -> bytes:
    """A BMP with a 40-byte info header and zeroed pixel rows."""
    row = ((width * bits + 31) // 32) * 4
    pixels = b"\x00" * row * height
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, bits, 0, len(pixels), 2835, 2835, 0, 0)
    header = b"BM" + struct.pack("<IHHI", 14 + len(info) + len(pixels), 0, 0, 14 + len(info))
    return header + info + pixels


def tiff(width: int, height: int) -> bytes:
    """A little-endian TIFF with one strip of zeroed 8-bit gray pixels."""
    strip = b"\x00" * width * height
    entries = [(256, 3, 1, width), (257, 3, 1, height), (258, 3, 1, 8), (273, 4, 1, 0), (277, 3, 1, 1),
               (279, 4, 1, len(strip))]
    ifd_size = 2 + 12 * len(entries) + 4
    offset = 8 + ifd_size
    body = struct.pack("<H", len(entries))
    for tag, kind, count, value in entries:
        value = offset if tag == 273 else value
        packed = struct.pack("<HH", value, 0) if kind == 3 else struct.pack("<I", value)
        body += struct.pack("<HHI", tag, kind, count) + packed
    return b"II*\x00" + struct.pack("<I", 8) + body + struct.pack("<I", 0) + strip


def jpeg(width: int, height: int, components: int = 3) -> bytes:
    """The markers of a baseline JPEG (SOI, SOF0, SOS with a dummy scan, EOI)."""
    sof = struct.pack(">BHHB", 8, height, width, components) + b"".join(
        struct.pack(">BBB", i + 1, 0x11, 0) for i in range(components))
    sos = struct.pack(">B", components) + b"".join(struct.pack(">BB", i + 1, 0) for i in range(components)) \
        + b"\x00\x3f\x00"
    return (b"\xff\xd8" + b"\xff\xc0" + struct.pack(">H", len(sof) + 2) + sof
            + b"\xff\xda" + struct.pack(">H", len(sos) + 2) + sos + b"\x12\x34" + b"\xff\xd9")
