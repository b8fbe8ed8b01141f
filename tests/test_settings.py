"""Tests for loading and validating settings. The API key used here is a dummy value."""

from pathlib import Path

import pytest

from filmledger.settings import Settings, SettingsError, load_settings


def load(tmp_path, text, **environ):
    path = tmp_path / "settings.toml"
    path.write_text(text)
    return load_settings(str(path), environ)


def test_example_file_matches_defaults():
    example_path = Path(__file__).parents[1] / "settings.example.toml"
    assert load_settings(str(example_path), {}) == Settings()


def test_env_vars_override_file_and_repr_hides_api_key(tmp_path):
    settings = load(
        tmp_path,
        "[run]\nboard_length = 3\nstore_raw = false",
        FILMLEDGER_RUN_BOARD_LENGTH="7",
        FILMLEDGER_RUN_STORE_CLEANED="True",
        FILMLEDGER_SERVICE_API_KEY="12345",
    )
    assert (settings.run.board_length, settings.service.api_key) == (7, "12345")
    assert settings.run.store_cleaned and not settings.run.store_raw
    assert "12345" not in repr(settings)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("[servise]", "unknown sections: servise"),
        ("service.baseUrl = 'x'", "unknown setting service.baseUrl"),
        ("run = 5", "run must be a section"),
        ("run.board_length = true", "must be of type int"),
        ("run.log_level = 'LOUD'", "must be one of"),
        ("service.max_attempts = 0", "must be positive"),
        ("storage.raw = ' '", "must name a folder"),
        ("storage.output = 'data/raw/results'", "must lie outside storage.raw"),
        ("not toml", "cannot read settings"),
    ],
)
def test_rejects_invalid_settings(tmp_path, text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load(tmp_path, text)
