"""Pack the library into one file that ``spark-submit --py-files`` takes."""

from __future__ import annotations

import sys
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile


def package(path: str) -> str:
    """Write the library's modules to a new zip file."""
    root = Path(__file__).parent
    with ZipFile(path, "x", ZIP_DEFLATED) as out:
        for module in sorted(root.rglob("*.py")):
            out.write(module, module.relative_to(root.parent))
    return path


if __name__ == "__main__":
    print(package(sys.argv[1]))
