"""DataFrame-in, DataFrame-out steps. Each module covers one subject: ``taxonomy`` (leaves, categories,
labelling), ``duplicates`` (repeated keys), ``conflicts`` (label collisions), ``detections`` (crawl boxes and
product ids), ``store`` (folder listings), ``fetch`` (link validation and fetching), ``images`` (decoding,
audits, thumbnails), ``keyed`` (keyed product files), ``profile`` (sharing profiles and review samples),
``graph`` (connected components), ``sketches`` (approximate summaries), ``models`` (learned helpers) and
``joins`` (bounded broadcasts and hot-key splits used by the others)."""
