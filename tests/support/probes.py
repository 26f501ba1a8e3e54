"""Ways to see what a job does on its workers."""

import sys
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

from twotrack.models import Recogniser, ToneModel

# Workers can't import the tests, so the classes here travel whole.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SpyModel:
    """The tone model, leaving a note in ``folder`` for every waveform. It fails on hearing ``fatal_text``."""

    folder: Path
    fatal_text: str | None = None

    def load(self) -> Recogniser:
        return Recogniser(16000, self._transcribe)

    def _transcribe(self, waveform) -> dict:
        self.folder.mkdir(exist_ok=True)
        (self.folder / f"{len(waveform)}.{uuid.uuid4().hex}").touch()
        transcript = ToneModel().transcribe(waveform)
        if transcript["text"] == self.fatal_text:
            raise RuntimeError("the model crashed")
        return transcript

    def lengths(self) -> list[int]:
        """The number of samples in each waveform heard so far."""
        return [int(note.stem) for note in self.folder.glob("*")]

    def calls(self) -> int:
        return len(self.lengths())


def put_files(folder: Path, files: dict[str, bytes | None]) -> str:
    """Write the files that have content below ``folder``."""
    for name, content in files.items():
        if content is not None:
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(content)
    return str(folder)


def read_folder_files(folder: Path) -> dict[str, bytes]:
    """Every file below ``folder``, hidden ones included."""
    return {
        path.relative_to(folder).as_posix(): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }
