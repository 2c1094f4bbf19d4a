"""Layout of the jobs' output directory."""

from dataclasses import dataclass


@dataclass(frozen=True)
class OutputPaths:
    root: str

    @property
    def panel(self) -> str:
        return f"{self.root}/panel"

    @property
    def profiles(self) -> str:
        return f"{self.root}/profiles"

    @property
    def sets(self) -> str:
        return f"{self.root}/sets"

    @property
    def encodings(self) -> str:
        return f"{self.root}/encodings"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def winners(self) -> str:
        return f"{self.root}/winners"

    @property
    def curves(self) -> str:
        return f"{self.root}/curves"

    @property
    def scores(self) -> str:
        return f"{self.root}/scores"

    @property
    def forecast(self) -> str:
        return f"{self.root}/forecast.csv"

    @property
    def stages(self) -> str:
        return f"{self.root}/stages"
