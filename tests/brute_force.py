"""Pure-Python reference implementations that operate on lists of cell tuples."""

from collections import defaultdict


def build_row_images(cells) -> dict:
    """Return each row's latest ``(column, ts, value)`` per column, in column order."""
    rows = defaultdict(dict)
    for key, family, qualifier, ts, value in sorted(cells):
        rows[key][family, qualifier] = ((family, qualifier), ts, value)
    return {key: list(columns.values()) for key, columns in rows.items()}


def verdict(source_image: list, peer_image: list) -> str:
    """Compare a source row image with a peer row image and return the verdict."""
    if source_image == peer_image:
        return "GOOD"
    return (
        "BAD"
        if any(a[0] == b[0] and a[1] > b[1] for a, b in zip(source_image, peer_image))
        else "UPDATED"
    )


def reason(source_image: list, peer_image: list) -> str:
    """Return the mismatch reason for a source row image and a peer row image."""
    if len(source_image) != len(peer_image):
        return "CELL_COUNT" if peer_image else "MISSING_ROW"
    fields = ("COLUMN", "TIMESTAMP", "VALUE")
    mismatches = (
        f
        for a, b in zip(source_image, peer_image)
        for f, x, y in zip(fields, a, b)
        if x != y
    )
    return next(mismatches, "NONE")


def compute_verdicts(source, peer) -> dict:
    """Return the verdict for each source row key."""
    peer_images = build_row_images(peer)
    return {
        key: verdict(image, peer_images.get(key, []))
        for key, image in build_row_images(source).items()
    }


def counters(source, peer) -> tuple[int, int, int]:
    """Return the counts of GOOD, BAD and UPDATED rows."""
    verdicts = list(compute_verdicts(source, peer).values())
    return verdicts.count("GOOD"), verdicts.count("BAD"), verdicts.count("UPDATED")
