from factweave.cli import main

main()
