"""The jobs: functions of a session and a folder of input tables that return a DataFrame."""
