import sys

from carecensus.cli import main
from carecensus.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
