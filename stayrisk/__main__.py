"""Run a job from the command line."""

from stayrisk.cli import main

if __name__ == "__main__":
    main()
