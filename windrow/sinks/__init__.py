"""Output writers. Each overwrites only its own file or subdirectory in the output directory."""
