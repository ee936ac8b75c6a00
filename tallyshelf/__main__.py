from tallyshelf.cli import main

main()
