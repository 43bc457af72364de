"""Image bytes: format sniffing as a built-in expression, and a vectorised decode check.

Sniffing stays in the JVM (``hex`` of the leading bytes). Decoding needs the compressed pixel data, so it runs as an
Arrow-batched pandas UDF over the binary column; it verifies the container and inflates the pixel stream, the work
that decides whether a file is a complete, readable image, without materialising pixels.
"""

from __future__ import annotations

import struct
import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading bytes of the recognised formats, as hex text.
PNG_MAGIC = "89504E470D0A1A0A"
JPEG_MAGIC = "FFD8FF"
GIF87_MAGIC = "474946383761"   # GIF87a
GIF89_MAGIC = "474946383961"   # GIF89a
BMP_MAGIC = "424D"             # BM
TIFF_LE_MAGIC = "49492A00"     # II*\0
TIFF_BE_MAGIC = "4D4D002A"     # MM\0*
RIFF_MAGIC = "52494646"        # RIFF
WEBP_TAG = "57454250"          # WEBP, at byte offset 8

DECODED_SCHEMA = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_format(content) -> Column:
    """Real format named by the leading bytes: png, jpeg, gif, bmp, tiff or webp; null otherwise."""
    head = F.hex(F.substring(_col(content), 1, 12))
    return (F.when(head.startswith(PNG_MAGIC), F.lit("png"))
            .when(head.startswith(JPEG_MAGIC), F.lit("jpeg"))
            .when(head.startswith(GIF87_MAGIC) | head.startswith(GIF89_MAGIC), F.lit("gif"))
            .when(head.startswith(BMP_MAGIC), F.lit("bmp"))
            .when(head.startswith(TIFF_LE_MAGIC) | head.startswith(TIFF_BE_MAGIC), F.lit("tiff"))
            .when(head.startswith(RIFF_MAGIC) & (F.substring(head, 17, 8) == WEBP_TAG), F.lit("webp")))


# ---------------------------------------------------------------------------------------------------------------
# Decoding checks, one per container. Each returns (width, height, channels) for a complete image, else None.

_PNG_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}
_PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def _png_rows(width: int, height: int, bits_per_pixel: int, interlaced: bool):
    """(row count, bytes per row including the filter byte) of each pass of the pixel stream."""
    def stride(w):
        return 1 + (w * bits_per_pixel + 7) // 8
    if not interlaced:
        return [(height, stride(width))]
    passes = []
    for x0, y0, dx, dy in _ADAM7:
        w = (width - x0 + dx - 1) // dx if width > x0 else 0
        h = (height - y0 + dy - 1) // dy if height > y0 else 0
        if w and h:
            passes.append((h, stride(w)))
    return passes


def _decode_png(data: bytes):
    pos, size = 8, len(data)
    header, has_trns, idat, ended = None, False, [], False
    while pos + 12 <= size:
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        end = pos + 12 + length
        if end > size:
            return None
        body = data[pos + 8:pos + 8 + length]
        if zlib.crc32(kind + body) & 0xFFFFFFFF != struct.unpack(">I", data[end - 4:end])[0]:
            return None
        if kind == b"IHDR":
            if length != 13:
                return None
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"tRNS":
            has_trns = True
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not idat:
        return None
    width, height, depth, colour, compression, filtering, interlace = header
    if width == 0 or height == 0 or colour not in _PNG_SAMPLES or compression or filtering or interlace > 1:
        return None
    if not ended:
        return None
    passes = _png_rows(width, height, depth * _PNG_SAMPLES[colour], bool(interlace))
    try:  # one byte more than the header promises, so that a longer stream takes no more memory
        pixels = zlib.decompressobj().decompress(b"".join(idat), sum(rows * size for rows, size in passes) + 1)
    except zlib.error:
        return None
    offset = 0
    for rows, row_bytes in passes:
        need = rows * row_bytes
        if offset + need > len(pixels):
            return None
        if max(pixels[offset:offset + need:row_bytes]) > 4:
            return None
        offset += need
    channels = _PNG_CHANNELS[colour]
    if colour == 3 and has_trns:
        channels = 4
    if colour == 4:
        channels = 4
    return width, height, channels


def _decode_jpeg(data: bytes):
    pos, size, dims, scan = 2, len(data), None, None
    while pos + 4 <= size:
        if data[pos] != 0xFF:
            return None
        marker = data[pos + 1]
        if marker == 0xFF:
            pos += 1
            continue
        (length,) = struct.unpack(">H", data[pos + 2:pos + 4])
        if pos + 2 + length > size:
            return None
        if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
            h, w = struct.unpack(">HH", data[pos + 5:pos + 9])
            dims = (w, h, 1 if data[pos + 9] == 1 else 3)
        if marker == 0xDA:
            scan = pos + 2 + length
            break
        pos += 2 + length
    if scan is None or dims is None or dims[0] == 0 or dims[1] == 0:
        return None
    # Image data, then the end marker; what follows it doesn't matter.
    return dims if data.find(b"\xFF\xD9", scan) > scan else None


def _gif_colours(flags: int) -> int:
    """Bytes of the colour table that a GIF header or image descriptor announces."""
    return 3 << (flags & 7) + 1 if flags & 0x80 else 0


def _decode_gif(data: bytes):
    w, h, flags = struct.unpack("<HHB", data[6:11])
    pos, has_image = 13 + _gif_colours(flags), False
    while data[pos] != 0x3B:
        if data[pos] == 0x2C:
            pos += 11 + _gif_colours(data[pos + 9])
            has_image = has_image or data[pos] > 0
        elif data[pos] == 0x21:
            pos += 2
        else:
            return None
        while data[pos]:
            pos += data[pos] + 1
        pos += 1
    return (w, h, 3) if w and h and has_image else None


def _decode_bmp(data: bytes):
    if len(data) < 30:
        return None
    (declared,) = struct.unpack("<I", data[2:6])
    (pixel_offset,) = struct.unpack("<I", data[10:14])
    w, h = struct.unpack("<ii", data[18:26])
    (bits,) = struct.unpack("<H", data[28:30])
    row = ((abs(w) * bits + 31) // 32) * 4
    if w <= 0 or h == 0 or len(data) < max(declared, pixel_offset + row * abs(h)):
        return None
    return w, abs(h), 4 if bits == 32 else 3


def _decode_tiff(data: bytes):
    order = "<" if data[:2] == b"II" else ">"
    if len(data) < 8:
        return None
    (ifd,) = struct.unpack(order + "I", data[4:8])
    if ifd + 2 > len(data):
        return None
    (count,) = struct.unpack(order + "H", data[ifd:ifd + 2])
    tags = {}
    for i in range(count):
        at = ifd + 2 + 12 * i
        if at + 12 > len(data):
            return None
        tag, kind, n = struct.unpack(order + "HHI", data[at:at + 8])
        value = struct.unpack(order + ("H" if kind == 3 else "I"), data[at + 8:at + (10 if kind == 3 else 12)])[0]
        tags[tag] = (value, n)
    w, h = tags.get(256, (0, 0))[0], tags.get(257, (0, 0))[0]
    offset, length = tags.get(273, (0, 0))[0], tags.get(279, (0, 0))[0]
    if not w or not h or (tags.get(273, (0, 0))[1] == 1 and offset + length > len(data)):
        return None
    samples = tags.get(277, (1, 1))[0]
    return w, h, {1: 1, 2: 2, 3: 3}.get(samples, 4)


def decode_image_bytes(data) -> tuple:
    """(readable, width, height, channels) of one file's bytes; unreadable content gives (False, None, ...)."""
    if data is None or len(data) < 8:
        return False, None, None, None
    data = bytes(data)
    try:
        if data.startswith(b"\x89PNG\r\n\x1a\n"):
            dims = _decode_png(data)
        elif data.startswith(b"\xFF\xD8\xFF"):
            dims = _decode_jpeg(data)
        elif data[:6] in (b"GIF87a", b"GIF89a"):
            dims = _decode_gif(data)
        elif data.startswith(b"BM"):
            dims = _decode_bmp(data)
        elif data[:4] in (b"II*\x00", b"MM\x00*"):
            dims = _decode_tiff(data)
        else:
            dims = None
    except (struct.error, IndexError, ValueError):
        dims = None
    if dims is None:
        return False, None, None, None
    return True, int(dims[0]), int(dims[1]), int(dims[2])


@F.pandas_udf(DECODED_SCHEMA)
def _decode_batch(content: pd.Series) -> pd.DataFrame:
    decoded = [decode_image_bytes(b) for b in content]
    frame = pd.DataFrame(decoded, columns=["readable", "width", "height", "channels"])
    for c in ("width", "height", "channels"):
        frame[c] = frame[c].astype("Int32")
    return frame


def decode_image(content) -> Column:
    """Struct (readable, width, height, channels) of an image's bytes, decoded in Arrow batches."""
    return _decode_batch(_col(content))


# ---------------------------------------------------------------------------------------------------------------
# Thumbnails of decoded pixels, for the review contact sheets.

def _area_average(values, target: int, axis: int):
    """Average ``values`` along ``axis`` into ``target`` equal cells, weighting pixels by their overlap with
    each cell: a cell's sum is the difference of the running sum at its two (fractional) edges."""
    import numpy as np
    n = values.shape[axis]
    moved = np.moveaxis(values, axis, 0)
    running = np.concatenate([np.zeros((1,) + moved.shape[1:]), np.cumsum(moved, axis=0)])
    padded = np.concatenate([moved, np.zeros((1,) + moved.shape[1:])])
    edges = np.arange(target + 1) * (n / target)
    whole = np.minimum(np.floor(edges).astype(int), n)
    part = (edges - whole).reshape((-1,) + (1,) * (moved.ndim - 1))
    at_edges = running[whole] + part * padded[whole]
    return np.moveaxis((at_edges[1:] - at_edges[:-1]) / (n / target), 0, axis)


def resize_area(pixels, width: int, height: int):
    """Resize (h, w, c) pixels to (height, width, c) by area averaging, rounding to the nearest level."""
    import numpy as np
    out = _area_average(_area_average(pixels.astype(np.float64), height, 0), width, 1)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def encode_png(pixels) -> bytes:
    """Encode (h, w, c) uint8 pixels (c = 1, 2, 3 or 4) as a PNG without filtering."""
    import numpy as np
    height, width, channels = pixels.shape
    colour = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    rows = np.concatenate([np.zeros((height, 1), dtype=np.uint8), pixels.reshape(height, -1)], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows.tobytes()))
            + chunk(b"IEND", b""))
